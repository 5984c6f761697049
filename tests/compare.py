"""Row-set comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _differ_by_summation_order(spark_rows, duck_rows, a: Counter, b: Counter) -> bool:
    """Whether the rows left over pair up with floats equal to 11 digits: such values can lie on both sides of a rounding step."""
    ours, theirs = ([r for r in map(tuple, rows) if tuple(map(_norm, r)) in extra] for rows, extra in ((spark_rows, a - b), (duck_rows, b - a)))
    by_rest = lambda r: [repr(_norm(v)) for v in r if not isinstance(v, float)] + [v for v in r if isinstance(v, float)]
    same = lambda x, y: math.isclose(x, y, rel_tol=1e-11, abs_tol=1e-11) if isinstance(x, float) and isinstance(y, float) else _norm(x) == _norm(y)
    return len(ours) == len(theirs) and all(all(map(same, r, q)) for r, q in zip(sorted(ours, key=by_rest), sorted(theirs, key=by_rest), strict=True))


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a != b and not _differ_by_summation_order(spark_rows, duck_rows, a, b):
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; spark-only {only_a}; sql-only {only_b}")


def duck(root: str, sql: str, tables=("city_temps", "country_temps", "global_temps", "weather_readings", "weather_messages")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchall()
