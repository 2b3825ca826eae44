import math

import pandas as pd


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = df.astype(object).where(pd.notna(df), None).values.tolist()

    def clean(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        return v

    rows = [tuple(clean(v) for v in r) for r in rows]

    def key(t):
        return tuple(
            (0, "") if v is None else (1, f"{v:.5g}") if isinstance(v, float) else (2, str(v)) for v in t
        )

    return sorted(rows, key=key)


def close(x, y, rel: float, abs_tol: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_frames_match(
    spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9, max_bad: int = 0
):
    """Same columns, same number of rows and, after sorting, the same values
    (doubles within the tolerances)."""
    assert list(spark_df.columns) == list(sql_df.columns)
    a, b = _rows(spark_df), _rows(sql_df)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not all(close(u, v, rel, abs_tol) for u, v in zip(x, y))]
    assert len(bad) <= max_bad, bad[:3]
