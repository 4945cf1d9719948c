"""Pieces of the DuckDB reference SQL that state what the reports return.

The reference SQL runs over the eight tables registered as views under their own
names. It is written independently of the Spark plans (window de-duplication,
correlated subqueries, integer arithmetic for exact half-up rounding) so that
comparing the two checks the Spark rewrites.
"""

from __future__ import annotations


def canonical_sql(col: str, spellings: tuple[str, ...]) -> str:
    """Trimmed, case-insensitive match to canonical spellings; others stay trimmed."""
    whens = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in spellings)
    return f"CASE lower(trim({col})) {whens} ELSE trim({col}) END"


STATUS_SQL = canonical_sql("status", ("Completed", "Canceled", "No-show", "Scheduled", "Rescheduled"))
PAYMENT_SQL = canonical_sql("payment_status", ("Paid", "Denied", "Pending"))
SCORE_SQL = "CASE WHEN progress_score BETWEEN 1 AND 10 THEN progress_score END"

# Current version of every appointment, with canonical status.
CURRENT_CTE = f"""cur AS (
    SELECT appointment_id, patient_id, therapist_id, appointment_date, recorded_at, {STATUS_SQL} AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) AS rn
          FROM appointments)
    WHERE rn = 1)"""

# Invoices with canonical payment status and the amount in cents.
INVOICES_CTE = f"""inv AS (
    SELECT billing_id, session_id, billing_date, amount, insurance_covered, patient_copay,
           {PAYMENT_SQL} AS payment_status, CAST(amount * 100 AS HUGEINT) AS cents
    FROM invoices)"""


def half_up(num: str, den: str) -> str:
    """round(num / den) half away from zero for integer expressions, NULL on a 0 or NULL den."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def pct(num: str, den: str) -> str:
    """100 * num / den, exact half-up to 2 places, as DOUBLE (integer inputs)."""
    return f"CAST({half_up(f'CAST({num} AS HUGEINT) * 10000', f'CAST({den} AS HUGEINT)')} AS DOUBLE) / 100"


def mean(total: str, count: str, places: int = 2) -> str:
    """total / count, exact half-up to ``places`` decimals, as DOUBLE (integer inputs)."""
    scale = 10 ** places
    return f"CAST({half_up(f'CAST({total} AS HUGEINT) * {scale}', f'CAST({count} AS HUGEINT)')} AS DOUBLE) / {scale}"


def money(cents: str) -> str:
    """Cents back to DECIMAL(22,2)."""
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2))"


def year_week_sql(col: str) -> str:
    return (f"CAST(year({col}) AS VARCHAR) || '-' || "
            f"lpad(CAST((dayofyear({col}) - (isodow({col}) - 1) + 9) // 7 AS VARCHAR), 2, '0')")
