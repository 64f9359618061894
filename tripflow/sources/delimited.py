"""Parse CSV lines into the typed columns of a declared layout, by position or by header.

``parse_lines`` is permissive and parses as much of each line as it can. ``validate_lines`` also
reports why each invalid line is rejected. Neither raises on malformed input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.fields import parse_field
from tripflow.operators.columns import compute_once
from tripflow.schemas import CsvLayout

# Standard CSV quoting: embedded quotes are doubled, and there is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Match a properly quoted field, falling back to everything up to the next comma.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"(?=,|\z)'
_ANY_FIELD = rf"(?>{_QUOTED_FIELD}|[^,]*+)"
# Match the start of a field that could be a number or a timestamp.
_NUMERIC_FIELD_START = r'(?:^|,)"? *+[+-]?\.?[0-9]'

# Rejection reasons.
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
WRONG_HEADER = "header"


def split_at_commas(line_col: str = "line_text") -> Column:
    """Split an unquoted line into an array of fields."""
    return F.split(line_col, ",")


def count_fields(line_col: str = "line_text") -> Column:
    """Count the fields in an unquoted line without splitting it."""
    return (
        F.octet_length(line_col) - F.octet_length(F.replace(line_col, F.lit(","))) + 1
    )


def is_blank_or_header(
    layout: CsvLayout, positions: Mapping[str, int] | None = None
) -> Column:
    """Match blank lines (spaces only) and lines with the layout's first column name in that column's position."""
    name, position = next(iter((positions or layout.positions).items()))
    header_pattern = f"(?i:{name})"
    field_pattern = "[^,]*+"
    if layout.quoted:
        header_pattern = f'(?:{header_pattern}|"{header_pattern}")'
        field_pattern = _ANY_FIELD
    return F.col("line_text").rlike(
        rf"^(?: *+\z|(?:{field_pattern},){{{position}}}{header_pattern}(?:,|\z))"
    )


def filter_data_lines(
    lines: DataFrame, layout: CsvLayout, positions: Mapping[str, int] | None = None
) -> DataFrame:
    """Drop blank lines and header lines, wherever they appear in a file."""
    return lines.filter(~is_blank_or_header(layout, positions))


def with_string_fields(
    lines: DataFrame,
    layout: CsvLayout,
    columns: Sequence[str] | None = None,
    positions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a string column for each of ``columns`` (default: all layout columns), keeping every line.

    Fields are read in layout order unless ``positions`` is given. Missing fields are null or
    empty, and extra fields are ignored.
    """
    columns = columns or layout.columns
    positions = layout.positions if positions is None else positions
    indices = {name: positions[name] for name in columns if name in positions}
    null_exprs = [f"string(NULL) AS {name}" for name in columns if name not in indices]
    if layout.quoted:
        fields, indices = F.array(*map(_extract_quoted_field, indices.values())), dict(
            zip(indices, range(len(indices)))
        )
    else:
        fields = F.split("line_text", ",", max(indices.values(), default=0) + 2)
    field_exprs = [
        f"get(fields, {position}) AS {name}" for name, position in indices.items()
    ]
    return compute_once(lines, fields=fields).selectExpr(
        *lines.columns, *field_exprs, *null_exprs
    )


def _extract_quoted_field(position: int) -> Column:
    field = F.regexp_extract(
        "line_text", rf"^(?:{_ANY_FIELD},){{{position}}}({_ANY_FIELD})", 1
    )
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(f"^{_QUOTED_FIELD}"), unquoted).otherwise(field)


def parse_lines(
    lines: DataFrame,
    layout: CsvLayout,
    columns: Sequence[str] | None = None,
    positions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Replace ``line_text`` with the layout's typed columns; see ``with_string_fields``.

    Blank lines and headers are dropped, but any line with a numeric-looking field is kept, as it may partly parse.
    Missing, empty and unparseable fields become null. Only the columns that a query uses are cast.
    Passing ``columns`` is faster still: lines are split only as far as needed, and filters do not repeat casts.
    """
    data_lines = lines.filter(
        ~is_blank_or_header(layout, positions)
        | F.col("line_text").rlike(_NUMERIC_FIELD_START)
    )
    fields_df = with_string_fields(data_lines, layout, columns, positions)
    if columns is None:
        return fields_df.select(
            *_metadata_columns(lines), *_cast_fields(layout, layout.columns)
        )
    typed_struct = F.struct(*_cast_fields(layout, columns))
    return compute_once(fields_df, typed=typed_struct).select(
        *_metadata_columns(lines), "typed.*"
    )


def validate_lines(
    lines: DataFrame, layout: CsvLayout, has_invalid_header: Column | bool = False
) -> DataFrame:
    """Parse the data lines of an unquoted layout and add the ``LINE_ERRORS_SCHEMA`` columns (null if valid).

    A line is valid if the layout allows its field count and every non-empty field can be parsed.
    ``bad_column`` is the first unparseable column, and is set only when the field count is valid.
    Lines for which ``has_invalid_header`` is true are always rejected.
    """
    if layout.quoted:
        raise ValueError(
            f"lines of the quoted layout {layout.name!r} cannot be checked by comma count"
        )
    error_cases = " ".join(
        f"WHEN typed.{name} IS NULL AND {name} != '' THEN '{name}'"
        for name in layout.columns
    )
    fields_df = with_string_fields(filter_data_lines(lines, layout), layout)
    typed_df = compute_once(
        fields_df, typed=F.struct(*_cast_fields(layout, layout.columns))
    )
    validated_df = compute_once(
        typed_df,
        bad_column=F.expr(f"CASE {error_cases} END"),
        field_count=count_fields(),
    )

    has_valid_count = F.col("field_count").between(
        len(layout.required_columns), len(layout.columns)
    )
    reason = F.when(F.lit(has_invalid_header), WRONG_HEADER).when(
        ~has_valid_count, WRONG_FIELD_COUNT
    )
    reason = reason.when(F.isnotnull("bad_column"), BAD_VALUE)
    return validated_df.select(
        *_metadata_columns(lines),
        "typed.*",
        reason.alias("reason"),
        F.when(has_valid_count, F.col("bad_column")).alias("bad_column"),
        *[
            F.when(reason.isNotNull(), F.col(name)).alias(name)
            for name in ("field_count", "line_text")
        ],
    )


def _metadata_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line_text"]


def _cast_fields(layout: CsvLayout, columns: Sequence[str]) -> list[Column]:
    return [
        parse_field(name, layout.schema[name].dataType).alias(name) for name in columns
    ]
