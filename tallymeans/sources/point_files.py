"""Parse and validate raw clustering input: ``x1,...,xd,label`` lines with no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, get, when

from tallymeans.errors import require_at_least
from tallymeans.functions.fields import parse_leading_doubles, split_fields
from tallymeans.functions.text import is_blank
from tallymeans.functions.vectors import is_finite_vector
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy, with_parsed

# Rejection reasons reported in the verdict column.
BLANK = "blank"
WRONG_FIELD_COUNT = "width"
BAD_NUMBER = "number"


def filter_arity(lines: DataFrame, dimensions: int) -> DataFrame:
    """Keep lines with exactly ``dimensions + 1`` fields."""
    require_at_least(1, dimensions=dimensions)
    return lines.filter(array_size(split_fields("line")) == dimensions + 1)


def check_points(
    lines: DataFrame, dimensions: int, *, labeled: bool = True, column: str = "line"
) -> DataFrame:
    """Add ``features``, ``label`` and a ``verdict`` of ``ok``, ``blank``, ``width`` or ``number``.

    If ``labeled`` is true, exactly one field must follow the coordinates. Otherwise any number of
    trailing fields is allowed, and no ``label`` column is added.
    """
    require_at_least(1, dimensions=dimensions)
    field_count = array_size("_fields")
    parsed_df = with_parsed(
        lines.withColumn("_fields", split_fields(column)),
        _fits=field_count == dimensions + 1 if labeled else field_count >= dimensions,
        features=parse_leading_doubles(column, "_fields", dimensions),
        **({"label": get("_fields", dimensions)} if labeled else {}),
    )
    verdict = (
        when(col("_fits") & is_finite_vector("features", dimensions), OK)
        .when(is_blank(column), BLANK)
        .when(col("_fits"), BAD_NUMBER)
        .otherwise(WRONG_FIELD_COUNT)
    )
    return parsed_df.withColumn("verdict", verdict).drop("_fields", "_fits")


def check_labeled_points(lines: DataFrame, dimensions: int) -> DataFrame:
    """Validate lines with ``dimensions + 1`` fields. Other lines are dropped, not rejected."""
    return check_points(lines, dimensions).filter(col("verdict").isin(OK, BAD_NUMBER))


def parse_labeled_points(
    lines: DataFrame, dimensions: int, reject_policy: RejectPolicy = SKIP_REJECTS
) -> DataFrame:
    """Return valid labeled point lines with ``features`` and the verbatim ``label`` added.

    ``reject_policy`` applies only to lines with the correct field count and an invalid number.
    """
    return reject_policy.screen(
        check_labeled_points(lines, dimensions), ["features", "label"]
    )


def parse_vectors(
    lines: DataFrame, dimensions: int, reject_policy: RejectPolicy = SKIP_REJECTS
) -> DataFrame:
    """Return lines that start with ``dimensions`` numbers, parsing those into ``features``."""
    return reject_policy.screen(
        check_points(lines, dimensions, labeled=False), ["features"]
    )


def validate_point_lines(
    lines: DataFrame, dimensions: int, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid lines and count all lines by ``file_name`` and ``verdict``.

    Returns ``file_name, verdict, n, first_line_id``. The id locates an example for debugging.
    """
    checked_df = check_points(lines, dimensions)
    RejectPolicy(quarantine_path).screen(checked_df, ["features", "label"])
    return checked_df.groupBy("file_name", "verdict").agg(
        count("*").alias("n"), F.min("line_id").alias("first_line_id")
    )
