"""Therapists' calendars: double bookings and booked against open hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import percent, rounded_mean
from carelens.operators.asof import in_force, join_as_of
from carelens.operators.overlap import overlapping_pairs
from carelens.plans.common import current_appointments, report
from carelens.plans.sql_fragments import CURRENT_CTE, mean, pct
from carelens.schema import CANCELED, COMPLETED, RESCHEDULED
from carelens.sources.tables import ClinicTables

HOUR = 3600


def _seconds(c: str) -> Column:
    """Seconds since 1970 of a time without time zone."""
    return F.unix_date(F.to_date(c)).cast("long") * 24 * HOUR + F.hour(c) * HOUR + F.minute(c) * 60 + F.second(c)


def _time(seconds: str) -> Column:
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


@report
def double_bookings(t: ClinicTables) -> DataFrame:
    """Pairs of appointments that overlap in one therapist's calendar, with the minutes they share.

    An appointment lasts as long as the therapist planned on that day. Canceled and rescheduled ones don't block the calendar.
    """
    cur = current_appointments(t, ("therapist_id", "appointment_date", "status")).where(
        F.coalesce(~F.col("status").isin(CANCELED, RESCHEDULED), F.lit(True)) & F.col("therapist_id").isNotNull())
    planned = join_as_of(cur, t.therapist_hours, "therapist_id", F.to_date(cur["appointment_date"]), "valid_from", ["session_minutes"])
    booked = planned.select("therapist_id", F.struct("appointment_id", "appointment_date").alias("visit"), _seconds("appointment_date").alias("start"),
                            (_seconds("appointment_date") + F.col("session_minutes") * 60).alias("end"))
    pairs = overlapping_pairs(booked, "therapist_id", "visit", "start", "end", HOUR)
    return pairs.select(
        "therapist_id", F.col("first.appointment_id").alias("first_appointment"), F.col("second.appointment_id").alias("second_appointment"),
        F.col("first.appointment_date").alias("first_start"), F.col("second.appointment_date").alias("second_start"),
        F.expr("cast(shared div 60 as int)").alias("overlap_minutes"))


def _monday(c: Column) -> Column:
    return F.date_sub(c, F.weekday(c))


@report
def therapist_capacity(t: ClinicTables) -> DataFrame:
    """Booked hours per therapist and week against the weekly hours in force on its Monday; weeks without appointments show 0."""
    known = t.therapists.select("therapist_id")
    cur = current_appointments(t, ("therapist_id", "appointment_date", "status")).join(known, "therapist_id", "left_semi")
    booked = cur.groupBy("therapist_id", _monday(F.to_date("appointment_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("booked"), F.count_if(F.col("status") == COMPLETED).alias("completed"))
    hours = in_force(t.therapist_hours, "therapist_id", "valid_from").join(known, "therapist_id", "left_semi")
    first_week, last_week = (booked.agg(end("week_start")).scalar() for end in (F.min, F.max))
    starts = F.greatest(first_week, _monday(F.date_add("valid_from", 6)))
    ends = F.least(last_week, _monday(F.date_sub("valid_until", 1)))
    weeks = hours.withColumns({"starts": starts, "ends": ends}).where("starts <= ends").select(
        "therapist_id", F.explode(F.expr("sequence(starts, ends, interval 7 days)")).alias("week_start"), "weekly_hours", "session_minutes")
    out = weeks.join(booked, ["therapist_id", "week_start"], "full").na.fill(0, ["booked", "completed"])
    minutes = F.col("booked") * F.col("session_minutes")
    return out.select("therapist_id", "week_start", "weekly_hours", "booked", "completed",
                      rounded_mean(minutes, F.lit(60)).alias("booked_hours"),
                      percent(minutes, F.col("weekly_hours") * 60).alias("utilization"))


_HOURS = """SELECT DISTINCT ON (therapist_id, valid_from) * FROM therapist_hours"""

DOUBLE_BOOKINGS_SQL = f"""
WITH {CURRENT_CTE}, h AS ({_HOURS}),
b AS (SELECT cur.therapist_id, appointment_id AS id, appointment_date AS s,
             appointment_date + to_minutes((SELECT max_by(session_minutes, valid_from) FROM h
                                            WHERE h.therapist_id = cur.therapist_id AND valid_from <= CAST(appointment_date AS DATE))) AS e
      FROM cur WHERE status IS NULL OR status NOT IN ('Canceled', 'Rescheduled'))
SELECT x.therapist_id, x.id AS first_appointment, y.id AS second_appointment, x.s AS first_start, y.s AS second_start,
       CAST(date_diff('second', y.s, least(x.e, y.e)) // 60 AS INTEGER) AS overlap_minutes
FROM b x JOIN b y ON x.therapist_id = y.therapist_id AND (x.s < y.s OR (x.s = y.s AND x.id < y.id)) AND y.s < x.e AND y.s < y.e
"""

THERAPIST_CAPACITY_SQL = f"""
WITH {CURRENT_CTE}, h AS ({_HOURS}),
b AS (SELECT therapist_id, CAST(date_trunc('week', appointment_date) AS DATE) AS week_start, count(*) AS booked,
             count(*) FILTER (WHERE status = 'Completed') AS completed
      FROM cur WHERE therapist_id IN (SELECT therapist_id FROM therapists) GROUP BY 1, 2),
w AS (SELECT DISTINCT week_start FROM (
          SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM b)),
g AS (SELECT t.therapist_id, w.week_start, (SELECT max_by(struct_pack(hours := weekly_hours, minutes := session_minutes), valid_from)
                                            FROM h WHERE h.therapist_id = t.therapist_id AND valid_from <= w.week_start) AS f
      FROM therapists t, w)
SELECT g.therapist_id, g.week_start, f.hours AS weekly_hours, coalesce(booked, 0) AS booked, coalesce(completed, 0) AS completed,
       {mean('coalesce(booked, 0) * f.minutes', '60')} AS booked_hours,
       {pct('coalesce(booked, 0) * f.minutes * 100', 'f.hours * 6000')} AS utilization
FROM g LEFT JOIN b USING (therapist_id, week_start) WHERE f IS NOT NULL OR booked IS NOT NULL
"""
