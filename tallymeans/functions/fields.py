"""Column expressions for splitting CSV fields and for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    format_string,
    java_method,
    length,
    lit,
    nanvl,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallymeans.functions import ColumnOrName, as_column
from tallymeans.functions.text import split_dropping_trailing

# Characters allowed in a decimal number with an optional sign, exponent and ASCII whitespace.
# Spark's cast also accepts "NaN", "inf", "1d" and hexadecimal floats, but within this character set
# it accepts exactly the valid decimals. This check is much cheaper than matching the full grammar.
DECIMAL_CHARS_PATTERN = r"[0123456789.eE+\- \t\n\x0B\f\r]++"

# A double-quoted CSV field, in which a literal quote is escaped by doubling it.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: ColumnOrName) -> Column:
    """Split on commas, with no quote handling, and drop trailing empty fields."""
    return split_dropping_trailing(line, ",")


def split_csv_record(line: ColumnOrName) -> Column:
    """Split on commas outside double quotes, keeping the quotes and trailing empty fields."""
    line = as_column(line)
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a double-quoted CSV field; leave other fields unchanged."""
    field = as_column(field)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z")
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def parse_double(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse a finite decimal number. Invalid input returns null, or fails the job if ``strict``."""
    text = as_column(text)
    number = when(text.rlike(rf"\A{DECIMAL_CHARS_PATTERN}\z"), text.try_cast("double"))
    # Values that overflow, such as 1e999, are cast to infinity. Multiplying by zero detects them,
    # because only infinity times zero is NaN.
    finite_value = nanvl(number + number * 0.0, lit(None))
    if not strict:
        return finite_value
    return coalesce(
        finite_value, raise_error(format_string("not a finite number: '%s'", text))
    )


def parse_leading_doubles(
    line: ColumnOrName, fields: ColumnOrName, count: int
) -> Column:
    """Parse the first ``count`` of a line's ``fields`` as doubles.

    The result is a finite vector only if all of them are finite decimals. A single regex validates
    the line, which is several times cheaper than validating each field.
    """
    is_well_formed = as_column(line).rlike(
        rf"\A(?>{DECIMAL_CHARS_PATTERN}(?:,|\z)){{{count}}}"
    )
    return when(is_well_formed, F.slice(fields, 1, count).try_cast("array<double>"))


def format_double(number: ColumnOrName) -> Column:
    """Format a double as the shortest decimal that round-trips: ``3.0``, ``2.0E-4``, ``1.5E7``.

    Spark's cast uses the same notation, but before Java 19 it emits extra digits for some very small
    and very large numbers (``1.9999999999999998E23`` for ``2.0E23``). Jackson, which is bundled with
    Spark, implements the corrected algorithm.
    """
    number = as_column(number)
    formatter = lit("com.fasterxml.jackson.core.io.NumberOutput"), lit("toString")
    return when(number.isNotNull(), java_method(*formatter, number, lit(True)))


def format_vector(vector: ColumnOrName, separator: str = ",") -> Column:
    """Format each element as :func:`format_double` does and join them with ``separator``."""
    vector = as_column(vector)
    cast_is_shortest = (array_min(vector) >= 1e-3) & (array_max(vector) < 1e7)
    formatted = when(cast_is_shortest, vector.cast("array<string>")).otherwise(
        transform(vector, format_double)
    )
    return array_join(formatted, separator)
