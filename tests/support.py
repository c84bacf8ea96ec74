"""Helpers shared by the tests: hand-made ledgers and row-bag comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerwise import schemas

# A hand-made export: made up for the tests. Each line exercises one rule: the
# first id seen is not the smallest and wins a same-day tie, white space varies,
# a purchase sits on the cutoff and one a day later, a recency of exactly -90, a
# free purchase, a holdout-only customer, an exact duplicate line and a line
# without a price.
F1_LINES = [
    "00003 19970115 2 30.00",
    "00003 19970115 1 10.00",
    "\t00001 19970101 1 12.00",
    "00002   19970310 5 50.00",
    "00002 19980401 1 20.00",
    "00002 19980402 2 25.00",
    "00004 19980101 1 8.00",
    "00004 19980515 1 0.00",
    "00005 19980630 3 40.00",
    "00006 19980102 1 15.00",
    "00006 19980102 1 15.00",
    "00007 19970601 1",
]


def lines_df(spark, lines, file_name="ledger_1997.txt"):
    rows = [(i + 1, file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LEDGER_LINES)


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("purchases", "ledger_lines", "customer_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
