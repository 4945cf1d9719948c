"""Declared schemas of the raw clinic tables and the status vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("referral_source", T.StringType()),
    T.StructField("enrollment_date", T.DateType()),
])

THERAPISTS = T.StructType([
    T.StructField("therapist_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("session_fee", T.DecimalType(12, 2)),
])

CARE_ASSIGNMENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("therapist_id", T.LongType()),
    T.StructField("frequency", T.StringType()),
])

APPOINTMENTS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("therapist_id", T.LongType()),
    T.StructField("appointment_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

THERAPY_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("date_completed", T.DateType()),
    T.StructField("progress_score", T.IntegerType()),
])

INVOICES = T.StructType([
    T.StructField("billing_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("billing_date", T.DateType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("insurance_covered", T.DecimalType(12, 2)),
    T.StructField("patient_copay", T.DecimalType(12, 2)),
    T.StructField("payment_status", T.StringType()),
])

CONCERNS = T.StructType([
    T.StructField("concern_id", T.LongType()),
    T.StructField("concern_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("severity", T.StringType()),
])

SESSION_CONCERNS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("concern_id", T.LongType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("billing_id", T.LongType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("payer", T.StringType()),
    T.StructField("paid_amount", T.DecimalType(12, 2)),
])

THERAPIST_HOURS = T.StructType([
    T.StructField("therapist_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("weekly_hours", T.DecimalType(12, 2)),
    T.StructField("session_minutes", T.IntegerType()),
])

# Table name (file name without extension) -> declared schema, in load order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "therapists": THERAPISTS,
    "care_assignments": CARE_ASSIGNMENTS,
    "appointments": APPOINTMENTS,
    "therapy_sessions": THERAPY_SESSIONS,
    "invoices": INVOICES,
    "concerns": CONCERNS,
    "session_concerns": SESSION_CONCERNS,
}

# With the tables that only billing and scheduling need.
ALL_TABLE_SCHEMAS: dict[str, T.StructType] = TABLE_SCHEMAS | {"payments": PAYMENTS, "therapist_hours": THERAPIST_HOURS}

# Canonical appointment statuses, in the spelling reports use.
COMPLETED = "Completed"
CANCELED = "Canceled"
NO_SHOW = "No-show"
SCHEDULED = "Scheduled"
RESCHEDULED = "Rescheduled"
APPOINTMENT_STATUSES = (COMPLETED, CANCELED, NO_SHOW, SCHEDULED, RESCHEDULED)
MISSED_STATUSES = (CANCELED, NO_SHOW)

# Canonical invoice payment statuses.
PAID = "Paid"
DENIED = "Denied"
PENDING = "Pending"
PAYMENT_STATUSES = (PAID, DENIED, PENDING)

# Progress scores are valid from 1 to 10; anything else counts as unknown.
SCORE_MIN = 1
SCORE_MAX = 10
