"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["patients", "tiles", "followups", "split_manifest"]


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    cols, expected = run_sql(data_dir, sql)
    got = spark_df.select(*cols).collect()
    e, g = normalise(expected), normalise([tuple(r) for r in got])
    assert len(e) == len(g), f"row count {len(g)} != {len(e)}"
    for re_, rg in zip(e, g):
        for a, b in zip(re_, rg):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(a)), (re_, rg)
            else:
                assert a == b, (re_, rg)
