"""Reports and operators on small tables made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carelens.operators.sequence import daily_sequence
from carelens.plans import extracts, feed, retention
from carelens.schema import TABLE_SCHEMAS
from carelens.sources.tables import SchemaMismatchError, read_table, tables_from_frames

DAY = dt.datetime(2025, 3, 3, 9)
ROWS = {
    "patients": [(1, "Ann", 40, None, None, None, None), (2, "Bo", 30, None, None, None, None), (3, "Cy", 20, None, None, None, None)],
    "therapists": [(7, "Dr. T", "CBT", None), (8, "Dr. U", "CBT", None)],
    "care_assignments": [(1, 7, "Weekly"), (1, 7, "Weekly"), (1, 8, None), (2, 7, "Monthly")],
    # appointment 10 was corrected later; 12 belongs to a patient without assignment
    "appointments": [(10, 1, 7, DAY, "Scheduled", DAY), (10, 1, 7, DAY, " completed", DAY + dt.timedelta(1)), (12, 3, 7, DAY, "Completed", DAY)],
    "therapy_sessions": [(100, 10, DAY.date(), 5)],
    "invoices": [(500, 100, DAY.date(), None, None, None, "Paid")],
    "concerns": [(1, "Grief", "x", None), (2, "Anger", "x", None), (3, "Sleep", "x", None)],
    # three sessions share 1 and 2; the pair of 1 and 3 is too rare
    "session_concerns": [(s, c) for s in (1, 2, 3) for c in (1, 2)] + [(1, 3)],
}


@pytest.fixture(scope="module")
def small(spark):
    return tables_from_frames({name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in ROWS.items()})


def test_patient_sessions_hold_all_visits_of_assigned_patients(small):
    rows = extracts.patient_sessions(small).select("patient_id", "therapist_id", "appointment_id", "status", "session_id").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 7, 10, "Completed", 100), (1, 8, 10, "Completed", 100), (2, 7, None, None, None)]


def test_session_extract_needs_the_assigned_therapist(small):
    rows = extracts.session_extract(small).select("patient_id", "therapist_id", "appointment_id", "session_id", "billing_id").collect()
    assert list(map(tuple, rows)) == [(1, 7, 10, 100, 500)]


def test_session_extract_keeps_visits_without_note_or_bill(spark, small):
    frames = dict(small.items()) | {name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in {
        "appointments": [(n, 1, 7, DAY, "Completed", DAY) for n in (20, 21, 22, 23)],
        # none for 20; that of 21 has no bill; that of 22 has two
        "therapy_sessions": [(201, 21, None, None), (202, 22, DAY.date(), 5), (203, 23, DAY.date(), 5)],
        "invoices": [(n, session, DAY.date(), None, None, None, None) for n, session in ((1, 202), (2, 202), (3, 203), (4, 999))],
    }.items()}
    rows = extracts.session_extract(tables_from_frames(frames)).select("appointment_id", "session_id", "billing_id").collect()
    assert sorted(map(tuple, rows), key=str) == [(20, None, None), (21, 201, None), (22, 202, 1), (22, 202, 2), (23, 203, 3)]


def test_retention_labels_follow_the_given_thresholds(small):
    ten_days_later = DAY.date() + dt.timedelta(10)
    label = lambda *limits: {r.retention_status for r in retention.patient_churn(small, ten_days_later, *limits).collect()}
    assert label() == {"Active"}
    assert label(((10, "Churned"), (9, "At Risk"))) == {"At Risk"}
    assert label(((9, "Churned"), (5, "At Risk"))) == {"Churned"}


def test_sequence_keeps_rows_without_entity(spark):
    rows = spark.createDataFrame([(None, 1, dt.date(2025, 1, 1), 2), (None, 2, dt.date(2025, 1, 2), 3), (5, 3, dt.date(2025, 1, 1), 1)],
                                 "who long, id long, day date, value int")
    assert daily_sequence(rows, "who", "day", ["id"]).count() == 3


def test_tables_written_for_two_locations_stay_apart(spark, data_dir):
    first = feed.appointment_current_table(spark, f"{data_dir}/sf0.001")
    n = first.count()
    feed.appointment_current_table(spark, f"{data_dir}/odd")
    assert first.count() == n


def test_missing_and_mistyped_columns_are_errors(spark, tmp_path):
    path = f"{tmp_path}/therapists.parquet"
    good = spark.createDataFrame(ROWS["therapists"], TABLE_SCHEMAS["therapists"])
    good.write.parquet(path)
    assert read_table(spark, str(tmp_path), "therapists").count() == 2
    good.drop("specialty").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "therapists")


def test_column_missing_in_one_file_is_an_error(spark, tmp_path):
    path = f"{tmp_path}/therapists.parquet"
    good = spark.createDataFrame(ROWS["therapists"], TABLE_SCHEMAS["therapists"])
    good.write.parquet(path)
    assert read_table(spark, str(tmp_path), "therapists").count() == 2
    good.drop("specialty").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "therapists")
