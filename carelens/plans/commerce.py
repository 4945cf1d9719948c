"""The generic operators over an order, line-item and product-event schema.

The clinic reports are built from operators that name no clinic column. These
reports apply the same operators to a retail schema (orders, line items, parts,
suppliers, customers and a user event stream), so every operator also runs, and
is checked, on tables it was not written for. Each takes the folder holding the
tables as ``<name>.parquet``.

Events with an unknown user belong to no sequence and are left out of the
per-user reports. In the same way, orders without a customer or a date are no part of
a customer's or month's figures, and line items without a supplier, an order or a branded
part none of the supplier ranking or the brand pairs. Within one user, events are ordered by time (unknown time
first) and then by every other column, so repeated event ids and exact
re-deliveries still have one well-defined order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import percent
from carelens.operators.bands import band_summary
from carelens.operators.basket import co_occurrence
from carelens.operators.breakdown import status_breakdown
from carelens.operators.periods import period_change, running_total
from carelens.operators.ranking import leaderboard
from carelens.operators.recency import recency_segments
from carelens.operators.sequence import daily_sequence, first_last_change, steps_to_milestone
from carelens.operators.shares import share_of_total
from carelens.plans.sql_fragments import pct
from carelens.sources.tables import table_path

# Order status codes: F fulfilled, O open, P partly shipped.
ORDER_STATUS_CLASSES = {"fulfilled": ["F"], "open": ["O"], "partial": ["P"]}

# Customer recency: over 365 idle days is Lapsed, over 180 is Cooling, otherwise Active.
CUSTOMER_RECENCY = ((365, "Lapsed"), (180, "Cooling"))
CUSTOMER_AS_OF = dt.date(2001, 8, 2)

# Part size bands, both ends inclusive; other sizes are Oversize.
PART_SIZE_BANDS = ((1, 10, "Small"), (11, 25, "Medium"), (26, 40, "Large"))

EVENT_TIEBREAK = ["event_id", "event_type", "value", "props"]


def _read(spark: SparkSession, location: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name)).select(*columns)


def _user_events(spark: SparkSession, location: str) -> DataFrame:
    ev = _read(spark, location, "events", "event_id", "ts", "user_id", "event_type", "value", "props")
    return ev.filter(F.col("user_id").isNotNull())


def order_priority_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Orders per priority split by status, the open order value and the fulfilled share."""
    orders = _read(spark, location, "orders", "o_orderpriority", "o_orderstatus", "o_totalprice")
    out = status_breakdown(orders, ["o_orderpriority"], "o_orderstatus", ORDER_STATUS_CLASSES, total="orders",
                           extra=[F.sum(F.when(F.col("o_orderstatus") == "O", F.col("o_totalprice"))).alias("open_value")])
    return out.select("o_orderpriority", "orders", "fulfilled", "open", "partial", "open_value",
                      percent("fulfilled", "orders").alias("fulfilled_pct"))


def customer_recency(spark: SparkSession, location: str, as_of: dt.date = CUSTOMER_AS_OF) -> DataFrame:
    """Per ordering customer: last order day, idle days until ``as_of`` and a recency segment."""
    orders = _read(spark, location, "orders", "o_custkey", "o_orderdate").filter(F.col("o_custkey").isNotNull())
    return recency_segments(orders, ["o_custkey"], "o_orderdate", as_of, CUSTOMER_RECENCY, "Active",
                            last="last_order", idle="idle_days", label="segment")


def monthly_order_growth(spark: SparkSession, location: str) -> DataFrame:
    """Orders per order month, the previous month present and the change and growth in percent."""
    orders = _read(spark, location, "orders", "o_orderdate").filter(F.col("o_orderdate").isNotNull())
    monthly = orders.groupBy(F.date_format("o_orderdate", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    return period_change(monthly, "month", "orders", previous="prev_orders", change="change", growth_pct="growth_pct")


def daily_event_totals(spark: SparkSession, location: str) -> DataFrame:
    """Events per calendar day and the running total of events up to that day.

    Events of unknown time come first, on a row without a day, so the last total counts every event.
    """
    ev = _read(spark, location, "events", "ts")
    daily = ev.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    return running_total(daily, "day", "events", name="cumulative_events")


def user_event_trajectory(spark: SparkSession, location: str) -> DataFrame:
    """Each event's place in its user's sequence, the previous event's value and the direction."""
    seq = daily_sequence(_user_events(spark, location), "user_id", "ts", EVENT_TIEBREAK,
                         previous={"prev_value": "value"}, position="position")
    direction = (F.when(F.col("position") == 1, "First")
                 .when(F.col("value").isNull() | F.col("prev_value").isNull(), "Unknown")
                 .when(F.col("value") > F.col("prev_value"), "Up")
                 .when(F.col("value") < F.col("prev_value"), "Down")
                 .otherwise("Flat"))
    return seq.select("user_id", "event_id", "ts", "event_type", "position", "value", "prev_value",
                      direction.alias("direction"))


def user_value_change(spark: SparkSession, location: str, n: int = 3) -> DataFrame:
    """Per user: mean value of the first ``n`` and last ``n`` events and the change between them."""
    ev = _user_events(spark, location)
    return first_last_change(ev, "user_id", "ts", EVENT_TIEBREAK, "value", n,
                             first="first_mean", last="last_mean", change="change")


def events_to_first_purchase(spark: SparkSession, location: str) -> DataFrame:
    """Per user who ever purchased: the position of the first purchase among all the user's events."""
    ev = _user_events(spark, location)
    return steps_to_milestone(ev, "user_id", "ts", EVENT_TIEBREAK, F.col("event_type") == "purchase",
                              name="events_to_purchase")


def brand_pairs(spark: SparkSession, location: str, min_support: int = 1, k: int | None = None) -> DataFrame:
    """Pairs of part brands ordered together: lines of brand a times lines of brand b per order.

    With ``k`` only the ``k`` most frequent pairs are kept (a top-k report; ties at the
    cut are broken by the brand names).
    """
    lines = _read(spark, location, "lineitem", "l_orderkey", "l_partkey").filter(F.col("l_orderkey").isNotNull())
    parts = _read(spark, location, "part", "p_partkey", "p_brand").filter(F.col("p_brand").isNotNull())
    branded = lines.join(parts, lines.l_partkey == parts.p_partkey).select("l_orderkey", "p_brand")
    pairs = co_occurrence(branded, "l_orderkey", "p_brand", a="brand_a", b="brand_b", count="pair_count")
    pairs = pairs.filter(F.col("pair_count") >= min_support)
    if k is not None:
        pairs = pairs.orderBy(F.desc("pair_count"), "brand_a", "brand_b").limit(k)
    return pairs


def customer_segment_share(spark: SparkSession, location: str) -> DataFrame:
    """Customers per market segment and each segment's percent of all customers."""
    cust = _read(spark, location, "customer", "c_mktsegment")
    counts = cust.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(counts, "customers", name="customer_share")


def supplier_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    """Per supplier: line items and quantity shipped, ranked by lines and dense-ranked by quantity."""
    lines = _read(spark, location, "lineitem", "l_suppkey", "l_quantity").filter(F.col("l_suppkey").isNotNull())
    per = lines.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("lines"),
                                         F.coalesce(F.sum("l_quantity"), F.lit(0.0)).alias("quantity"))
    return leaderboard(per, {"lines_rank": ("rank", F.desc("lines")),
                             "quantity_rank": ("dense_rank", F.desc("quantity"))})


def part_size_bands(spark: SparkSession, location: str) -> DataFrame:
    """Parts per size band with their mean and highest retail price."""
    parts = _read(spark, location, "part", "p_size", "p_retailprice")
    return band_summary(parts, "p_size", PART_SIZE_BANDS, "Oversize", [],
                        [F.count(F.lit(1)).alias("parts"), F.avg("p_retailprice").alias("avg_price"),
                         F.max("p_retailprice").alias("max_price")], band="size_band")


# DuckDB SQL stating what each report returns, over the tables registered as views
# under their own names. The per-user orderings use ROW_NUMBER over the whole user,
# which is what the bucketed sequence operator computes without one task per user.
_EVENT_ORDER = ("ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST, event_type ASC NULLS FIRST, "
                "value ASC NULLS FIRST, props ASC NULLS FIRST")

ORDER_PRIORITY_BREAKDOWN_SQL = f"""
SELECT o_orderpriority, count(*) AS orders,
       count(*) FILTER (WHERE o_orderstatus = 'F') AS fulfilled,
       count(*) FILTER (WHERE o_orderstatus = 'O') AS open,
       count(*) FILTER (WHERE o_orderstatus = 'P') AS partial,
       sum(o_totalprice) FILTER (WHERE o_orderstatus = 'O') AS open_value,
       {pct("count(*) FILTER (WHERE o_orderstatus = 'F')", 'count(*)')} AS fulfilled_pct
FROM orders GROUP BY o_orderpriority
"""

CUSTOMER_RECENCY_SQL = """
WITH last AS (SELECT o_custkey, max(o_orderdate)::DATE AS last_order FROM orders
              WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT o_custkey, last_order, date_diff('day', last_order, DATE '2001-08-02') AS idle_days,
       CASE WHEN date_diff('day', last_order, DATE '2001-08-02') > 365 THEN 'Lapsed'
            WHEN date_diff('day', last_order, DATE '2001-08-02') > 180 THEN 'Cooling'
            ELSE 'Active' END AS segment
FROM last
"""

MONTHLY_ORDER_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(o_orderdate, '%Y-%m') AS month, count(*) AS orders FROM orders
           WHERE o_orderdate IS NOT NULL GROUP BY 1),
p AS (SELECT month, orders, lag(orders) OVER (ORDER BY month) AS prev_orders FROM m)
SELECT month, orders, prev_orders, orders - prev_orders AS change,
       {pct('orders - prev_orders', 'prev_orders')} AS growth_pct
FROM p
"""

DAILY_EVENT_TOTALS_SQL = """
WITH d AS (SELECT ts::DATE AS day, count(*) AS events FROM events GROUP BY 1)
SELECT day, events, sum(events) OVER (ORDER BY day NULLS FIRST) AS cumulative_events FROM d
"""

USER_EVENT_TRAJECTORY_SQL = f"""
WITH s AS (SELECT user_id, event_id, ts, event_type, value,
                  row_number() OVER (PARTITION BY user_id {_EVENT_ORDER}) AS position,
                  lag(value) OVER (PARTITION BY user_id {_EVENT_ORDER}) AS prev_value
           FROM events WHERE user_id IS NOT NULL)
SELECT user_id, event_id, ts, event_type, position::INTEGER AS position, value, prev_value,
       CASE WHEN position = 1 THEN 'First'
            WHEN value IS NULL OR prev_value IS NULL THEN 'Unknown'
            WHEN value > prev_value THEN 'Up' WHEN value < prev_value THEN 'Down' ELSE 'Flat' END AS direction
FROM s
"""

USER_VALUE_CHANGE_SQL = f"""
WITH s AS (SELECT user_id, value, row_number() OVER (PARTITION BY user_id {_EVENT_ORDER}) AS pos,
                  count(*) OVER (PARTITION BY user_id) AS total
           FROM events WHERE user_id IS NOT NULL),
e AS (SELECT user_id, avg(value) FILTER (WHERE pos <= 3) AS first_mean,
             avg(value) FILTER (WHERE pos > total - 3) AS last_mean FROM s GROUP BY 1)
SELECT user_id, first_mean, last_mean, last_mean - first_mean AS change FROM e
"""

EVENTS_TO_FIRST_PURCHASE_SQL = f"""
WITH s AS (SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id {_EVENT_ORDER}) AS pos
           FROM events WHERE user_id IS NOT NULL)
SELECT user_id, min(pos)::INTEGER AS events_to_purchase FROM s WHERE event_type = 'purchase' GROUP BY 1
"""

BRAND_PAIRS_SQL = """
WITH b AS (SELECT l_orderkey, p_brand, count(*) AS n FROM lineitem JOIN part ON l_partkey = p_partkey
           WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL GROUP BY 1, 2)
SELECT x.p_brand AS brand_a, y.p_brand AS brand_b, sum(x.n * y.n) AS pair_count
FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.p_brand < y.p_brand
GROUP BY 1, 2
"""

CUSTOMER_SEGMENT_SHARE_SQL = f"""
WITH c AS (SELECT c_mktsegment, count(*) AS customers FROM customer GROUP BY 1)
SELECT c_mktsegment, customers, {pct('customers', 'sum(customers) OVER ()')} AS customer_share FROM c
"""

SUPPLIER_LEADERBOARD_SQL = """
WITH s AS (SELECT l_suppkey, count(*) AS lines, coalesce(sum(l_quantity), 0.0) AS quantity FROM lineitem
           WHERE l_suppkey IS NOT NULL GROUP BY 1)
SELECT l_suppkey, lines, quantity, rank() OVER (ORDER BY lines DESC)::INTEGER AS lines_rank,
       dense_rank() OVER (ORDER BY quantity DESC)::INTEGER AS quantity_rank
FROM s
"""

PART_SIZE_BANDS_SQL = """
SELECT CASE WHEN p_size BETWEEN 1 AND 10 THEN 'Small' WHEN p_size BETWEEN 11 AND 25 THEN 'Medium'
            WHEN p_size BETWEEN 26 AND 40 THEN 'Large' ELSE 'Oversize' END AS size_band,
       count(*) AS parts, avg(p_retailprice) AS avg_price, max(p_retailprice) AS max_price
FROM part GROUP BY 1
"""
