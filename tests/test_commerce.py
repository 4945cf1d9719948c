"""The generic operators on the retail tables agree with their DuckDB SQL.

Checked on the two smallest samples and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from carelens.plans import commerce
from tests.sqlcheck import mismatches

TABLES = ("orders", "lineitem", "part", "customer", "events")

CASES = {
    "order_priority_breakdown": (commerce.order_priority_breakdown, commerce.ORDER_PRIORITY_BREAKDOWN_SQL),
    "customer_recency": (commerce.customer_recency, commerce.CUSTOMER_RECENCY_SQL),
    "monthly_order_growth": (commerce.monthly_order_growth, commerce.MONTHLY_ORDER_GROWTH_SQL),
    "daily_event_totals": (commerce.daily_event_totals, commerce.DAILY_EVENT_TOTALS_SQL),
    "user_event_trajectory": (commerce.user_event_trajectory, commerce.USER_EVENT_TRAJECTORY_SQL),
    "user_value_change": (commerce.user_value_change, commerce.USER_VALUE_CHANGE_SQL),
    "events_to_first_purchase": (commerce.events_to_first_purchase, commerce.EVENTS_TO_FIRST_PURCHASE_SQL),
    "brand_pairs": (commerce.brand_pairs, commerce.BRAND_PAIRS_SQL),
    "customer_segment_share": (commerce.customer_segment_share, commerce.CUSTOMER_SEGMENT_SHARE_SQL),
    "supplier_leaderboard": (commerce.supplier_leaderboard, commerce.SUPPLIER_LEADERBOARD_SQL),
    "part_size_bands": (commerce.part_size_bands, commerce.PART_SIZE_BANDS_SQL),
}


def duck_rows(location: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, sample, name):
    fn, sql = CASES[name]
    location = f"{data_dir}/{sample}"
    df = fn(spark, location)
    names, want = duck_rows(location, sql)
    assert df.columns == names
    problems = mismatches([tuple(r) for r in df.collect()], want)
    assert not problems, "\n".join(problems)


def test_brand_pairs_top_k(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    full = commerce.brand_pairs(spark, location).collect()
    top = commerce.brand_pairs(spark, location, min_support=2, k=5).collect()
    ranked = sorted((r for r in full if r.pair_count >= 2), key=lambda r: (-r.pair_count, r.brand_a, r.brand_b))
    assert [tuple(r) for r in top] == [tuple(r) for r in ranked[:5]]
