"""Order-free comparison of result rows with a tolerance for floating point."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def _sort_key(row: Sequence) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (bool, int)):
            key.append((1, int(v)))
        elif isinstance(v, float):
            key.append((2, 0.0) if math.isnan(v) else (1, float(f"{v:.8g}")))
        elif isinstance(v, (list, tuple)):
            key.append((3, str([f"{x:.8g}" if isinstance(x, float) else x for x in v])))
        else:
            key.append((4, str(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """The two row collections are equal as multisets (floats within tolerance)."""
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"row {i} differs:\n  {x}\n  {y}"
