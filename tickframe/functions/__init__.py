"""Column-level helpers: finiteness tests, safe ratios, clipping and cell parsing."""

from tickframe.functions.numeric import (
    clip,
    finite_or_null,
    is_finite,
    is_up,
    nan_to_null,
    ratio,
)

__all__ = ["clip", "finite_or_null", "is_finite", "is_up", "nan_to_null", "ratio"]
