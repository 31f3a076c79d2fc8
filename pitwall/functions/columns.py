"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published position is a number only when it is an integral numeral,
# such as '7' or '7.0'; 'R', 'NC', 'DQ', 'W' and '' are not.
_INTEGRAL_NUMERAL = r"^[0-9]+(\.0+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_number(raw: str | Column = "position_raw") -> Column:
    """Integer position of a published position text, else null."""
    t = F.trim(_col(raw))
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(_INTEGRAL_NUMERAL), digits.try_cast("int")).cast("int")


def lap_seconds(ms: str | Column = "lap_ms") -> Column:
    """Milliseconds to fractional seconds; null stays null."""
    return (_col(ms).cast("double") / F.lit(1000.0)).cast("double")


def mean_seconds(ms: str | Column) -> Column:
    """Mean of millisecond values in seconds, from the exact integer sum."""
    x = _col(ms)
    return (F.sum(x).cast("double") / F.count(x) / F.lit(1000.0)).cast("double")


def tidy_code(code: str | Column = "driver") -> Column:
    """Driver codes compare after trimming and upper-casing."""
    return F.upper(F.trim(_col(code)))


def is_testing(event_format: str | Column = "event_format") -> Column:
    """A testing event has format 'testing'; a null format is not testing."""
    return F.coalesce(_col(event_format) == F.lit("testing"), F.lit(False))


def is_grand_prix(event_name: str | Column = "event_name") -> Column:
    """Names containing 'grand prix' in any letter case (Unicode lower-casing)."""
    return F.coalesce(F.lower(_col(event_name)).contains("grand prix"), F.lit(False))


def sample_std_or_zero(c: str | Column) -> Column:
    """Sample standard deviation, 0.0 for a single value, null for none."""
    x = _col(c)
    return F.when(F.count(x) == 1, F.lit(0.0)).otherwise(F.stddev_samp(x))


# A decimal numeral, optionally signed, with an optional fraction.
_DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def coerce_numeric(c: str | Column) -> Column:
    """Text to double; anything that is not a plain decimal numeral is null.

    Guards against lenient parsing ('NaN', '1d', 'Infinity' all become null).
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_DECIMAL_NUMERAL), t.try_cast("double"))


def duration_seconds(c: str | Column) -> Column:
    """A day-time interval or a millisecond count as fractional seconds."""
    x = _col(c)
    number = x.cast("decimal(18,6)").cast("double")
    return F.when(F.typeof(x).startswith("interval"), number).otherwise(number / 1000.0)


def position_error(predicted: str | Column = "predicted_position", actual: str | Column = "actual_position") -> Column:
    """Predicted minus actual position; positive means the driver beat the forecast."""
    return (_col(predicted) - _col(actual)).cast("int")
