"""Compare a Spark result with DuckDB rows as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("shoppers", "products", "shop_orders", "order_lines", "stock_moves", "depot_moves")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.4f}"))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows: list, expected: list, columns: list[str] | None = None):
    got = sorted((tuple(r) for r in spark_rows), key=_key)
    exp = sorted((tuple(r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}"
        for i, (x, y) in enumerate(zip(g, e)):
            name = columns[i] if columns else i
            assert same(x, y), f"column {name}: {x!r} != {y!r}\n got {g}\n exp {e}"
