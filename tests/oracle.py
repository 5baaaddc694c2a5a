"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math

import duckdb

TABLES = [
    "rtc_monthly",
    "dim_subscriber",
    "dim_price_plan",
    "dim_subscriber_hist",
    "usage_cdr",
    "fct_charge",
    "customer",
    "orders",
    "lineitem",
    "nation",
    "region",
]


def connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(value, digits: int):
    if value is None:
        return "NULL"
    try:
        if isinstance(value, float) or hasattr(value, "dtype"):
            f = float(value)
            if math.isnan(f):
                return "NULL"
            f = round(f, digits) + 0.0
            if f.is_integer():
                return str(int(f))
            return repr(f)
    except (TypeError, ValueError):
        pass
    if hasattr(value, "isoformat"):
        text = value.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if str(value) in ("NaT", "nan"):
        return "NULL"
    return str(value)


def rows_of(records, digits: int):
    return sorted(tuple(_canon(v, digits) for v in r) for r in records)


def mismatch(spark_df, con, sql: str, digits: int = 6):
    """None when equal as multisets of rows (floats rounded), else a short description."""
    got_cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall(), digits)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns {got_cols} != {want_cols}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        if a != b:
            return f"first difference {a} != {b}"
    return None
