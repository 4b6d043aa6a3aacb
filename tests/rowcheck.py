"""Row-set comparison of Spark results with DuckDB SQL over the same landed tables."""

import math

import duckdb
import pandas as pd

TABLES = ["quote_ticks", "note_ticks", "quote_messages", "poll_responses", "envelope_lines", "instruments"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            col = df[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif df[c].dtype == object and len(df) and hasattr(df[c].dropna().iloc[0], "isoformat"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df


def rows_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-12) -> None:
    """Assert the two results hold the same multiset of rows; doubles compare within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _normalise(actual), _normalise(expected)
    floats = [c for c in actual.columns if pd.api.types.is_float_dtype(expected[c])]
    keys = [c for c in actual.columns if c not in floats]
    order = keys + floats
    a = actual.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        left = a[c].astype(object).where(a[c].notna(), None).tolist()
        right = e[c].astype(object).where(e[c].notna(), None).tolist()
        diff = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
        assert not diff, f"column {c} differs at {diff[:5]}: {[left[i] for i in diff[:5]]} vs {[right[i] for i in diff[:5]]}"
    for c in floats:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if x is None or y is None or (isinstance(x, float) and math.isnan(x)):
                assert (x is None or math.isnan(x)) and (y is None or math.isnan(y)), (c, i, x, y)
            else:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=0.0), (c, i, x, y)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def sql_rows(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()
