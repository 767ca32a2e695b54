"""Small helpers shared by the tests."""

from __future__ import annotations

import math


def rows_of(df, *cols):
    """Rows as plain tuples, in a stable order."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(left, right) -> bool:
    if len(left) != len(right):
        return False
    return all(len(x) == len(y) and all(same_value(a, b) for a, b in zip(x, y)) for x, y in zip(left, right))
