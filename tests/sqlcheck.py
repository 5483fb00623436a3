"""Compare a DataFrame with DuckDB SQL over the landed tables, as multisets."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else float(f"{float(v):.6g}")
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(norm(x)) for x in v) + "]"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, sql: str, con) -> None:
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    res = con.execute(sql)
    assert [d[0].lower() for d in res.description] == [c.lower() for c in cols]
    exp = Counter(tuple(norm(v) for v in r) for r in res.fetchall())
    assert got == exp, f"missing {list((exp - got).items())[:3]} extra {list((got - exp).items())[:3]}"
