"""Small helpers shared by the other expression modules."""

import math
import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if all the columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_finite(column: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above every number, so NaN passes ``x > 0``."""
    return F.abs(column) < math.inf


def is_positive(column: ColumnOrName) -> Column:
    """Return true for a finite number greater than zero."""
    return (as_column(column) > 0) & is_finite(column)


def strictly_between(
    column: ColumnOrName, lower_bound: float, upper_bound: float
) -> Column:
    """Like ``Column.between``, but with exclusive bounds."""
    value = as_column(column)
    return (value > lower_bound) & (value < upper_bound)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
