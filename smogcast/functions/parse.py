"""Parse dirty text into instants and numbers, the strict way.

Spark's casts are lenient (``'1d'`` casts to 1.0, a string without an
offset is read in the session time zone), so each parser first checks the
text against the exact shape it accepts and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 date-time with 'T', optional fraction and an optional zone
#: suffix ('Z' or +HH:MM); no suffix means UTC wall time.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

#: A plain decimal number with an optional exponent (no words, no NaN or infinity).
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO date-time text to a timestamp instant; NULL when invalid.

    An offset or 'Z' is honoured, text without one is UTC, fractions of a
    second are kept (to the microsecond) and impossible calendar dates such
    as 2025-02-30 are rejected.  The result does not depend on the session
    time zone.
    """
    s = _col(text)
    zoned = F.when(s.rlike(ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def is_valid_instant(text) -> Column:
    """True when ``text`` parses with :func:`parse_instant` (never NULL)."""
    return F.coalesce(parse_instant(text).isNotNull(), F.lit(False))


#: Characters trimmed from both ends of numeric text.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(text) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def parse_decimal(text) -> Column:
    """Text to a finite double; junk, NaN, infinity and overflow give NULL.

    The shape check excludes NaN and infinity words; the magnitude check
    catches literals that overflow to infinity (such as 1e999).
    """
    t = trim_space(text)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def nan_to_null(value) -> Column:
    """Normalise a double's NaN to NULL so NULL is the only missing marker."""
    v = _col(value)
    return F.when(~F.isnan(v), v)
