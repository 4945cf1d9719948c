"""What one task holds must not grow with the tables."""

from __future__ import annotations

import re

import pytest

from carelens.plans import extracts, progress, retention
from carelens.sources import tables


def test_extract_adds_attributes_last(spark, data_dir, capsys):
    """Names would travel through the shuffles of the other joins otherwise."""
    extracts.session_extract.run(spark, f"{data_dir}/sf0.001").explain()
    top = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "therapist_id" in top


def test_extract_joins_bills_to_notes(spark, data_dir, capsys):
    """Appointments without a note have no session_id; joined by it, they would all meet in one task."""
    extracts.session_extract.run(spark, f"{data_dir}/sf0.001").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "ShuffledHashJoin [patient_id" in joins[0]  # looks assignments up; appointments stay unsorted
    assert "[appointment_id" in joins[1] and "[session_id" in joins[2]


@pytest.mark.parametrize("report", [progress.patient_risk_recent, retention.no_show_streaks])
def test_sequences_shuffle_their_rows_once(spark, data_dir, capsys, report):
    """Rows are numbered and their groups summed up from the same shuffle, in partitions that follow the table."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is used again
    try:
        report.run(spark, f"{data_dir}/sf0.001").explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(struct(patient_id" in line]
    assert all("REPARTITION_BY_NUM" in line for line in dealt)
    assert ["ReusedExchange" in line for line in dealt] == [False, True]
