"""Log shift and its inverses for level series that contain zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Inverse transforms of ln(x + offset): the exact inverse, the expm1 form (one lower than the
#: exact inverse) and plain exp (no offset removed).
BACK_TRANSFORMS = ("exp", "expm1", "exp_only")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_shift(value, offset) -> Column:
    """ln(value + offset); NULL for non-positive arguments."""
    o = _col(offset) if not isinstance(offset, (int, float)) else F.lit(float(offset))
    return F.ln(_col(value) + o)


def back_transform(y, offset, method: str = "exp") -> Column:
    """Level from a log value: exp(y) - offset (default), expm1(y) - offset, or exp(y)."""
    if method not in BACK_TRANSFORMS:
        raise ValueError(f"method must be one of {BACK_TRANSFORMS}, not {method!r}")
    o = _col(offset) if not isinstance(offset, (int, float)) else F.lit(float(offset))
    if method == "exp":
        return F.exp(_col(y)) - o
    if method == "expm1":
        return F.expm1(_col(y)) - o
    return F.exp(_col(y))


def clip(value, low: float, high: float) -> Column:
    """Clamp to [low, high]; NULL stays NULL."""
    v = _col(value)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(low)), F.lit(high)))
