"""Scalar column functions used by the feature stages and the reports.

Each returns a native ``Column`` expression, so it is planned by Catalyst,
code-generated, and never leaves the JVM. The same meanings are available to
SQL text by name through :func:`tablecast.functions.sql.register_functions`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    FractionalType,
    IntegerType,
    LongType,
    ShortType,
)

INT_MIN = -2147483648
INT_MAX = 2147483647

# An optional sign then ASCII digits only, anchored to the whole text
# (\z rather than $, which would also accept a final line break).
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_or_zero(c: Column | str) -> Column:
    """Whole number toward zero: NULL or NaN give 0, the 32-bit range clamps.

    Text input is cast to double first; text that is not a number fails the
    query (under ANSI mode) instead of being silently zeroed.
    """
    x = _col(c).cast("double")
    clamped = F.greatest(F.least(x, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return F.when(x.isNull() | F.isnan(x), F.lit(0)).otherwise(clamped.cast("int"))


def strict_int_or_null(c: Column | str, data_type: DataType | None = None) -> Column:
    """Strict 32-bit integer parse of a value's decimal text, NULL when it fails.

    Integer-typed input passes through (longs only within the 32-bit range) and
    fractional types are truncated toward zero and clamped to it; anything else is read as text: an
    optional sign and ASCII digits only, so the text '65.0' fails.
    """
    x = _col(c)
    if isinstance(data_type, FractionalType):
        return F.when(x.isNotNull() & ~F.isnan(x.cast("double")), truncate_or_zero(x))
    if isinstance(data_type, (IntegerType, ShortType, ByteType)):
        return x.cast("int")
    if isinstance(data_type, LongType):
        return F.when(x.between(INT_MIN, INT_MAX), x.cast("int"))
    text = x.cast("string")
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def parse_int_or_zero(c: Column | str, data_type: DataType | None = None, default: int = 0) -> Column:
    """Strict integer parse with ``default`` for NULL, 'NA', padding, decimal text or overflow."""
    return F.coalesce(strict_int_or_null(c, data_type), F.lit(default))


def extract_title(c: Column | str) -> Column:
    """Text between the first ', ' and the next '. ' after it; NULL when absent or empty."""
    name = _col(c)
    comma = F.instr(name, ", ")
    rest = F.substr(name, comma + F.lit(2))
    dot = F.instr(rest, ". ")
    return F.when((comma > 0) & (dot > 1), F.substr(rest, F.lit(1), dot - F.lit(1)))


def map_codes(c: Column | str, mapping: Mapping[str, int], default: int) -> Column:
    """Exact-text lookup into small integer codes; NULL and anything unlisted give ``default``."""
    x = _col(c)
    expr = None
    for text, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(x == F.lit(text), F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def equals_text(c: Column | str, text: str) -> Column:
    """Indicator: the value's text equals ``text`` exactly; NULL gives false."""
    return _col(c).cast("string").eqNullSafe(F.lit(text))


def has_family(siblings: Column | str, parents: Column | str) -> Column:
    """True when the two relative counts add up above zero; NULL if either is NULL."""
    return (_col(siblings) + _col(parents)) > 0


def is_child(age: Column | str, threshold: int = 16) -> Column:
    """Age below ``threshold``; a NULL age stays NULL."""
    return _col(age) < F.lit(threshold)


def is_adult_of_sex(sex: Column | str, age: Column | str, value: str, threshold: int = 16) -> Column:
    """Age at least ``threshold`` and sex exactly ``value``; NULL age gives NULL, NULL sex false."""
    a = _col(age)
    return F.when(a.isNotNull(), (a >= F.lit(threshold)) & _col(sex).eqNullSafe(F.lit(value)))


def log_target(c: Column | str) -> Column:
    """ln(x + 1); NULL for NULL input and for x + 1 <= 0."""
    return F.log1p(_col(c).cast("double"))


def restore_target(c: Column | str) -> Column:
    """Back from the log scale: exp(|p|) - 1, so the result is never negative."""
    return F.expm1(F.abs(_col(c)))


def binarize_prediction(c: Column | str) -> Column:
    """1 when the prediction is above 0 (NaN is not), else 0; NULL stays NULL."""
    x = _col(c)
    return ((x > 0) & ~F.isnan(x)).cast("int")


def prediction_to_label(c: Column | str) -> Column:
    """A class index held as a double, as an integer label."""
    return _col(c).cast("int")
