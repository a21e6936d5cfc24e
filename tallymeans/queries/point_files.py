"""Queries that parse and validate raw point files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tallymeans.functions import fields
from tallymeans.queries import sql
from tallymeans.queries.inputs import DIMENSIONS, MEASURES, measure_columns
from tallymeans.sources import csv_files, point_files
from tallymeans.sources.archives import restore_text
from tallymeans.sources.quarantine import RejectPolicy
from tallymeans.sources.tables import read_table
from tallymeans.sources.workspace import results_folder


def _read_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines", spread=True)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on commas into one row per field, dropping trailing empty fields."""
    exploded_fields = posexplode(fields.split_fields("line")).alias("field_no", "field")
    return _read_point_lines(spark, data_dir).select("line_id", exploded_fields)


SPLIT_FIELDS_SQL = f"""
SELECT line_id, unnest(range(len(fields)))::INT AS field_no, unnest(fields) AS field
FROM {sql.POINT_FIELDS} WHERE NOT regexp_full_match(line, ',+')
"""


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each field as a double, returning null if it is not a finite decimal."""
    fields_df = split_fields(spark, data_dir)
    return fields_df.select(
        "line_id", "field_no", fields.parse_double("field").alias("number")
    )


PARSE_DOUBLE_SQL = f"""
SELECT line_id, field_no, {sql.number("field")} AS number FROM ({SPLIT_FIELDS_SQL})
"""


def filter_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only lines with the field count expected for a labeled point."""
    lines = read_table(spark, data_dir, "point_lines")
    return point_files.filter_arity(lines, DIMENSIONS).select("line_id", "line")


FILTER_ARITY_SQL = f"SELECT line_id, line FROM point_lines WHERE len({sql.FIELDS}) = 5"


def parse_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines of four numbers and a label, quarantining those with an invalid number."""
    reject_policy = RejectPolicy(
        f"{results_folder(spark, 'parse_labeled_points')}/quarantine"
    )
    points = point_files.parse_labeled_points(
        _read_point_lines(spark, data_dir), DIMENSIONS, reject_policy
    )
    return points.select("line_id", *measure_columns(), "label")


PARSE_LABELED_POINTS_SQL = f"""
SELECT line_id, {sql.columns("f", "x")}, label FROM {sql.LABELED_POINTS}
"""


def parse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first four fields of each line as a vector, quarantining lines that fail."""
    reject_policy = RejectPolicy(f"{results_folder(spark, 'parse_vectors')}/quarantine")
    points = point_files.parse_vectors(
        _read_point_lines(spark, data_dir), DIMENSIONS, reject_policy
    )
    return points.select("line_id", *measure_columns())


PARSE_VECTORS_SQL = f"SELECT line_id, {sql.columns('f', 'x')} FROM {sql.VECTORS}"


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file that are valid for clustering, and rejected lines by reason."""
    quarantine_path = f"{results_folder(spark, 'validate_point_files')}/quarantine"
    return point_files.validate_point_lines(
        _read_point_lines(spark, data_dir), DIMENSIONS, quarantine_path
    )


VALIDATE_POINT_FILES_SQL = f"""
SELECT file_name,
       CASE WHEN {sql.IS_BLANK} THEN 'blank' WHEN len(fields) <> 5 THEN 'width'
            WHEN len(f) <> 4 THEN 'number' ELSE 'ok' END AS verdict,
       count(*) AS n, min(line_id) AS first_line_id
FROM {sql.POINT_FIELDS} GROUP BY ALL
"""


def read_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point files as headerless CSV, quarantining records with too many fields."""
    input_dir = restore_text(_read_point_lines(spark, data_dir))
    reject_policy = RejectPolicy(
        f"{results_folder(spark, 'read_csv_table')}/quarantine"
    )
    column_types = ["double"] * DIMENSIONS + ["string"]
    return csv_files.read_csv_table(
        spark, input_dir, [*MEASURES, "label"], column_types, reject_policy
    )


READ_CSV_TABLE_SQL = f"""
WITH records AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda t: if(regexp_full_match(t, '"([^"]|"")*"'), replace(t[2:-2], '""', '"'), t)) AS r
    FROM point_lines WHERE NOT {sql.IS_BLANK})
SELECT {", ".join(f"{sql.number(f'r[{i}]')} AS x{i}" for i in range(1, 5))},
       nullif(r[5], '') AS label
FROM records WHERE len(r) <= 5
"""
