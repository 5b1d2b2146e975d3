"""Text to typed values, as the consumer types the 13 wire strings.

Every cast yields NULL for text it cannot read instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text Spark reads as a float: sign, digits with an optional point, an optional exponent,
# or the special words NaN, Inf and Infinity; white space around is allowed.
FLOAT_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\s*$"
# Integer text with an optional fraction that is cut: '12.7' reads as 12.
INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# A date, a date-time with a space, or an ISO date-time with T, an optional fraction and an optional offset.
TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"|T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_float(c: Column | str) -> Column:
    """Decimal text to the nearest 32-bit float; too large gives +-Infinity, other text NULL."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT), c.try_cast("float"))


def text_to_int(c: Column | str) -> Column:
    """Integer text to a 32-bit int, a fraction cut; exponents, overflow and other text give NULL."""
    c = _col(c)
    return F.regexp_extract(c, INT_TEXT, 1).try_cast("int")


def text_to_bool(c: Column | str) -> Column:
    """'true' or 'false' in any case; anything else, padded text included, gives NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def text_to_timestamp(c: Column | str) -> Column:
    """Date or date-time text read in the session zone (UTC), an offset applied; impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), F.try_to_timestamp(c))
