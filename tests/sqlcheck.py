"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from carelens.schema import ALL_TABLE_SCHEMAS


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the clinic tables as views under their own names."""
    con = duckdb.connect()
    for name in ALL_TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), str(v))
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((0,) if v is None else (1, _norm(v)[:2]) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        x, y = na[1], nb[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return na == nb


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (order ignored), at most ``limit`` of them."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count: spark {len(spark_rows)} vs sql {len(duck_rows)}")
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n      sql   {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, sql: str, location: str, ordered: bool = False) -> list[str]:
    """Run both sides and list the differences (empty when they agree)."""
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(location)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    problems = []
    if names != df.columns:
        problems.append(f"columns: spark {df.columns} vs sql {names}")
    if ordered:
        if [_key(r) for r in spark_rows] != [_key(r) for r in duck_rows]:
            problems.append("row order differs")
    return problems + mismatches(spark_rows, duck_rows)
