"""Session data for analysts outside the practice."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import month_label, valid_score
from carelens.operators.bands import band_label
from carelens.plans.common import sessions_with_appointments
from carelens.plans.progress import AGE_BANDS, OTHER_AGES
from carelens.session import output_path
from carelens.sources.sinks import write_extract
from carelens.sources.tables import ClinicTables, load_tables

GROUP = ("age_group", "gender", "insurance_type")
RELEASED = ("patient_token", *GROUP, "specialty", "month", "progress_score")


def deidentified_sessions(t: ClinicTables, secret: bytes, smallest_group: int = 10) -> DataFrame:
    """One row per session note of a known patient and therapist, with a token in place of the patient.

    Tokens are keyed with ``secret``, so who has the tables but not the secret can't compute them; the same secret gives the same tokens again. Notes are withheld
    if fewer than ``smallest_group`` patients share their age group, gender and insurance type. Rows are ordered by what they show.
    """
    # the secret stays inside this function: as a literal it would show in plans and logs
    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest())

    notes = sessions_with_appointments(t, ("patient_id", "therapist_id")).join(
        t.therapists.select("therapist_id", "specialty"), "therapist_id").select("patient_id", "specialty", "date_completed", "progress_score")
    people = t.patients.select("patient_id", band_label("age", AGE_BANDS, OTHER_AGES).alias("age_group"), "gender", "insurance_type")
    seen = people.join(notes.select("patient_id").distinct(), "patient_id", "left_semi")
    large = seen.groupBy(*GROUP).count().where(F.col("count") >= smallest_group)
    same = [seen[c].eqNullSafe(large[c]) for c in GROUP]
    shown = seen.join(large, same, "left_semi").withColumn("patient_token", token("patient_id"))
    rows = notes.join(shown, "patient_id").select(
        "patient_token", *GROUP, "specialty", month_label("date_completed").alias("month"), valid_score("progress_score").alias("progress_score"))
    return rows.repartitionByRange("patient_token").sortWithinPartitions(*RELEASED)


def release_sessions(spark: SparkSession, location: str, secret: bytes | None = None) -> DataFrame:
    """Write the released rows under the shared folder and read them back.

    Without a `secret` each release uses a new random one that is kept nowhere, so no two releases can be linked.
    """
    released = deidentified_sessions(load_tables(spark, location), secret or secrets.token_bytes(32))
    return write_extract(released, output_path(spark, location, "extracts", "deidentified_sessions"))
