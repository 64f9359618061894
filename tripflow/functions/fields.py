"""Parse CSV fields into typed values, returning null for empty or malformed input.

Spark's casts accept values that meters never write (``NaN``, ``7d``, a date without a time) and
reject some that they do (``1.0`` as an integer), so each cast is guarded by a regex. Spaces around
numbers and timestamps are ignored. Each parser takes the name of a string column and uses a SQL
string, which builds the expressions for a line's twenty fields much faster than nested Column calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tripflow.schemas import MONEY

# Possessive quantifiers reject long malformed input without backtracking.
_DIGITS = r"[+-]?+\d++"
_WHOLE_NUMBER = _DIGITS + r"(?:\.0*+)?"
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?+\d++)?"
# Fast path for the common format: a match always fits in a double, so no cast is needed to check.
_FINITE_NUMBER = r"[+-]?+\d{1,300}+(?:\.\d*+)?"
_ZERO = r"(?=[+-]?+[0.]++(?!\d))" + _NUMBER
# Maximum digits in a 64-bit integer, excluding leading and trailing zeros.
_MAX_SIGNIFICANT_DIGITS = 19
_LIMITED_PRECISION_NUMBER = (
    rf"(?=[+-]?+[0.]*+(?:\d\.?+){{0,{_MAX_SIGNIFICANT_DIGITS}}}+[0.]*+(?!\d))" + _NUMBER
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HH_MM_SS = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_OF_DAY = rf"[ T]{_HH_MM_SS}(?:\.\d{{1,6}})?"


def _matches_sql(field: str, pattern: str) -> str:
    return rf"`{field}` RLIKE r'^ *+{pattern} *+\z'"


def _cast_if(condition: str, field: str, type_name: str) -> Column:
    return F.expr(f"CASE WHEN {condition} THEN try_cast(`{field}` AS {type_name}) END")


def read_number(field: str) -> Column:
    """Parse a finite decimal number such as ``7``, ``-1.50``, ``36.`` or ``2e3`` as a double."""
    return _cast_if(_is_number_sql(field), field, "double")


def is_number(field: str) -> Column:
    """Check whether ``read_number`` would return a non-null value; faster than parsing the field."""
    return F.expr(_is_number_sql(field))


def _is_number_sql(field: str) -> str:
    is_finite_sql = f"abs(try_cast(`{field}` AS double)) < double('inf')"
    return f"{_matches_sql(field, _FINITE_NUMBER)} OR ({_matches_sql(field, _NUMBER)} AND {is_finite_sql})"


def read_digits(field: str) -> Column:
    """Parse a field containing only an optional sign and digits as a 64-bit integer."""
    return _cast_if(
        f"NOT contains(`{field}`, '.') AND {_matches_sql(field, _DIGITS)}",
        field,
        "bigint",
    )


def parse_integer(field: str, data_type: IntegerType | LongType) -> Column:
    """Parse an integral value that fits ``data_type``: ``1``, ``1.0`` or ``2e3``, but not ``1.5``."""
    fixed_point_sql = f"try_cast(try_cast({_guard_extreme_exponent(field, '0.5')} AS decimal(38, {_MAX_SIGNIFICANT_DIGITS})) AS string)"
    digits_sql = f"""CASE
        WHEN {_matches_sql(field, _WHOLE_NUMBER)} THEN substring_index(`{field}`, '.', 1)
        WHEN {_matches_sql(field, _ZERO)} THEN '0'
        WHEN {_matches_sql(field, _LIMITED_PRECISION_NUMBER)} THEN replace({fixed_point_sql}, '.{"0" * _MAX_SIGNIFICANT_DIGITS}')
    END"""
    return _cast_with_codegen_split(digits_sql, data_type)


def parse_money(field: str, data_type: DecimalType = MONEY) -> Column:
    """Parse an amount rounded to the nearest cent (ties away from zero), or null if it overflows the type."""
    amount_sql = f"""CASE
        WHEN {_matches_sql(field, _MANTISSA)} THEN `{field}`
        WHEN {_matches_sql(field, _NUMBER)} THEN {_guard_extreme_exponent(field, "0")}
    END"""
    return _cast_with_codegen_split(amount_sql, data_type)


def _guard_extreme_exponent(field: str, underflow_value: str) -> str:
    """Build SQL that replaces tiny values with ``underflow_value`` and huge values with null.

    Rescaling them as decimals would take time proportional to their exponent.
    """
    magnitude_sql = f"abs(try_cast(`{field}` AS double))"
    return f"CASE WHEN {magnitude_sql} < 1e-9 THEN '{underflow_value}' WHEN {magnitude_sql} < 1e30 THEN `{field}` END"


def _cast_with_codegen_split(value_sql: str, data_type: DataType) -> Column:
    """Cast a SQL expression to ``data_type``.

    Repeating the expression makes Spark generate a separate method for it, small enough for the JVM to compile.
    """
    return F.expr(
        f"try_cast(greatest({value_sql}, {value_sql}) AS {data_type.simpleString()})"
    )


def read_time(field: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or ``T`` and up to six fractional digits."""
    return _cast_if(_matches_sql(field, _DATE + _TIME_OF_DAY), field, "timestamp_ntz")


def parse_strict_timestamp(field: str) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``: no ``T``, fraction or padding."""
    return _cast_if(
        rf"`{field}` RLIKE r'^{_DATE} {_HH_MM_SS}\z'", field, "timestamp_ntz"
    )


def parse_field(field: str, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Strings are unchanged, except that empty strings become null."""
    match data_type:
        case StringType():
            return F.nullif(field, F.lit(""))
        case IntegerType() | LongType():
            return parse_integer(field, data_type)
        case DoubleType():
            return read_number(field)
        case DecimalType():
            return parse_money(field, data_type)
        case TimestampNTZType():
            return read_time(field)
    raise TypeError(f"no reader for fields of type {data_type.simpleString()}")
