"""Read headerless CSV files with one record per line.

Spark's CSV source treats missing fields, extra fields and invalid numbers all as "malformed", and
the result depends on which columns a query selects. This module distinguishes the three: missing
fields and invalid numbers become null, and only records with extra fields are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    lit,
    nullif,
    size,
    when,
)

from tallymeans.errors import require_choice
from tallymeans.functions.fields import parse_double, split_csv_record, unquote
from tallymeans.functions.text import is_blank
from tallymeans.functions.vectors import is_finite_vector
from tallymeans.sources.lines import read_lines
from tallymeans.sources.point_files import BAD_NUMBER, BLANK, WRONG_FIELD_COUNT
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy, with_parsed

# Type widening order: each type accepts all values of the preceding types.
COLUMN_TYPES = ("bigint", "double", "string")


def _parse_records(lines: DataFrame) -> DataFrame:
    return with_parsed(
        lines.filter(~is_blank("line")), _fields=split_csv_record("line")
    )


def _cast_field(position: int, column_type: str) -> Column:
    text = unquote(get("_fields", position))
    if column_type == "double":
        return parse_double(text)
    return nullif(text, lit("")).try_cast(column_type)


def infer_types(lines: DataFrame, num_columns: int) -> list[str]:
    """Infer each column's narrowest type in a single pass, ignoring records with extra fields."""

    def infer_type_rank(position: int) -> Column:
        cast_checks = (
            _cast_field(position, column_type).isNotNull()
            for column_type in COLUMN_TYPES
        )
        return coalesce(
            *(when(can_cast, rank) for rank, can_cast in enumerate(cast_checks))
        )

    records = _parse_records(lines).filter(size("_fields") <= num_columns)
    ranks = records.agg(
        *(F.max(infer_type_rank(position)) for position in range(num_columns))
    ).first()
    return ["string" if rank is None else COLUMN_TYPES[rank] for rank in ranks]


def read_csv_table(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    types: Sequence[str] | None = None,
    rejects: RejectPolicy = SKIP_REJECTS,
) -> DataFrame:
    """Load CSV files as a table with the given column names, skipping blank lines.

    ``types`` must come from ``COLUMN_TYPES``. If omitted, they are inferred in an extra pass.
    """
    lines = read_lines(spark, path)
    types = infer_types(lines, len(names)) if types is None else types
    if len(types) != len(names):
        raise ValueError(f"got {len(names)} column names but {len(types)} types")
    for column_type in types:
        require_choice("a column's type", column_type, COLUMN_TYPES)
    verdict = when(size("_fields") <= len(names), OK).otherwise(WRONG_FIELD_COUNT)
    records = rejects.screen(
        _parse_records(lines).withColumn("verdict", verdict), ["_fields"]
    )
    return records.select(
        *(_cast_field(i, types[i]).alias(name) for i, name in enumerate(names))
    )


def check_csv_points(
    lines: DataFrame, measures: Sequence[str], label: str
) -> DataFrame:
    """Parse CSV lines into the ``measures`` and ``label`` columns and add a validation ``verdict``.

    A valid point has a finite number for each of ``measures``, followed only by an optional label.
    """
    columns = {name: _cast_field(i, "double") for i, name in enumerate(measures)}
    columns[label] = _cast_field(len(measures), "string")
    parsed = with_parsed(
        with_parsed(lines, _fields=split_csv_record("line")), **columns
    )
    verdict = (
        when(array_size("_fields") > len(columns), WRONG_FIELD_COUNT)
        .when(is_finite_vector(array(*measures), len(measures)), OK)
        .when(is_blank("line"), BLANK)
        .otherwise(BAD_NUMBER)
    )
    return parsed.withColumn("verdict", verdict).drop("_fields")
