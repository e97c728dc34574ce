"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os
from importlib import resources

import duckdb

from staysense.sources.schemas import TABLES


def sql_text(name: str) -> str:
    return resources.files("staysense.plans").joinpath("sql", f"{name}.sql").read_text()


def duck(data_dir: str, sql: str, rows: dict[str, str] | None = None):
    """Run ``sql`` over the folder's tables; ``rows`` limits a table to those a condition holds for."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}') WHERE {(rows or {}).get(t, True)}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, data_dir: str, sql: str, keys, tol: float = 1e-6, columns=None):
    """Rows of ``df`` equal the SQL result, matched on ``keys``."""
    cols, rows = duck(data_dir, sql)
    columns = columns or [c for c in cols if c in df.columns]
    expected = {tuple(r[cols.index(k)] for k in keys): r for r in rows}
    got = {tuple(r[k] for k in keys): r for r in df.select(*columns).collect()}
    assert len(got) == df.count(), "keys are not unique in the Spark result"
    missing = set(expected) - set(got)
    extra = set(got) - set(expected)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, r in expected.items():
        g = got[k]
        for c in columns:
            if not _close(g[c], r[cols.index(c)], tol):
                bad.append((k, c, g[c], r[cols.index(c)]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(expected)
