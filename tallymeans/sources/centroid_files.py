"""Read and write models as text files with one line per cluster, indexed by line position.

Centroid files contain lines of the form ``c1,...,cd,label+label``; a run saves iteration ``t`` as
``centroid<t>``. Center files contain lines of the form ``(c1, ..., cd)``.
"""

import posixpath
import re
from collections.abc import Iterable
from urllib.parse import quote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substr,
    url_decode,
    when,
)

from tallymeans.errors import ModelError
from tallymeans.functions.fields import format_vector, parse_leading_doubles
from tallymeans.functions.text import split_lines
from tallymeans.functions.vectors import is_finite_vector
from tallymeans.sources import filesystem
from tallymeans.sources.lines import write_whole_files
from tallymeans.sources.models import collect_centers
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy, with_parsed

CENTROID_FILE_PREFIX = "centroid"
ESCAPED_RUN_PREFIX = "run="
LABEL_SEPARATOR = "+"


def joined_labels() -> Column:
    """Format the ``labels`` array as ``a+b``, or as an empty string if there are no labels."""
    text = array_join(col("labels").cast("array<string>"), LABEL_SEPARATOR)
    return coalesce(text, lit("")).alias("labels")


def centroid_line() -> Column:
    """Format ``center`` and ``labels`` as a centroid file line."""
    return concat(format_vector("center"), lit(","), joined_labels())


def center_line() -> Column:
    """Format ``center`` as a center file line."""
    return concat(lit("("), format_vector("center", ", "), lit(")"))


def centroid_file_path(run_dir: str, round_no: int) -> str:
    """Return the path of a run's centroid file for the given iteration."""
    return f"{run_dir}/{CENTROID_FILE_PREFIX}{round_no}"


def _to_file_lines(clusters: DataFrame, file_name: Column, line: Column) -> DataFrame:
    return clusters.select(file_name, "cluster_no", line).toDF(
        "file", "line_no", "line"
    )


def _write_file(clusters: DataFrame, path: str, line: Column) -> None:
    filesystem.require_path_absent(clusters.sparkSession, path)
    folder, file_name = posixpath.split(path)
    write_whole_files(_to_file_lines(clusters, lit(file_name), line), folder)


def write_centroids(clusters: DataFrame, path: str) -> None:
    """Write ``cluster_no, center, labels`` as a new centroid file."""
    _write_file(clusters, path, centroid_line())


def write_round_centroids(clusters: DataFrame, run_dir: str) -> None:
    """Write ``round_no, cluster_no, center, labels`` as one new centroid file per iteration."""
    file_name = concat(lit(CENTROID_FILE_PREFIX), col("round_no").cast("string"))
    write_whole_files(_to_file_lines(clusters, file_name, centroid_line()), run_dir)


def write_centers(clusters: DataFrame, path: str) -> None:
    """Write ``cluster_no, center`` as a new center file."""
    _write_file(clusters, path, center_line())


def write_model_files(clusters: DataFrame, folder: str) -> None:
    """Write a model in both formats, as ``centroids`` and ``centers`` in a new folder."""
    filesystem.require_path_absent(clusters.sparkSession, folder)
    centroids = _to_file_lines(clusters, lit("centroids"), centroid_line())
    centers = _to_file_lines(clusters, lit("centers"), center_line())
    write_whole_files(centroids.union(centers), folder)


def read_centers(spark: SparkSession, path: str, dimensions: int) -> DataFrame:
    """Read ``cluster_no, center`` from a center file, or from a folder of part files in name order.

    Malformed lines raise an error.
    """
    files = spark.read.text(path, wholetext=True).filter("value != ''")
    part = struct(col("_metadata.file_path"), split_lines("value").alias("lines"))
    model = files.agg(flatten(sort_array(collect_list(part))["lines"]).alias("lines"))
    lines = model.select(posexplode("lines").alias("line_no", "line"))
    # Strip the parentheses and append a comma so the line parses as a centroid without labels.
    normalized_line = concat(regexp_extract("line", r"\A\((.*)\)\z", 1), lit(","))
    checked = check_centroid_lines(
        lines.withColumn("line", normalized_line), dimensions
    )
    validated = checked.withColumn(
        "verdict", expr("if(labels = '', verdict, 'damaged')")
    )
    return (
        RejectPolicy(strict=True)
        .screen(validated, ["center", "labels"])
        .select("cluster_no", "center")
    )


def run_folder_name(run_name: str) -> str:
    """Return a run's folder name, escaping names that a file system could reject or treat as hidden."""
    is_safe = re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_name, re.ASCII)
    return run_name if is_safe else ESCAPED_RUN_PREFIX + quote(run_name, safe="")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def read_centroid_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read ``run_name, round_no, line_no, line`` from all centroid files at or under ``paths``.

    The run name comes from the parent folder. Each file is read whole to preserve line positions,
    and the files are distributed across tasks.
    """
    files = spark.read.text(
        [paths] if isinstance(paths, str) else list(paths),
        wholetext=True,
        pathGlobFilter=f"{CENTROID_FILE_PREFIX}*",
        recursiveFileLookup=True,
    )
    file_pattern = rf"\A{CENTROID_FILE_PREFIX}(-?\d+)\z"
    folder = _percent_decode(element_at(split("_metadata.file_path", "/"), -2))
    decoded_name = _percent_decode(substr(folder, lit(len(ESCAPED_RUN_PREFIX) + 1)))
    return files.filter(col("_metadata.file_name").rlike(file_pattern)).select(
        when(folder.startswith(ESCAPED_RUN_PREFIX), decoded_name)
        .otherwise(folder)
        .alias("run_name"),
        regexp_extract("_metadata.file_name", file_pattern, 1)
        .cast("int")
        .alias("round_no"),
        posexplode(split_lines("value")).alias("line_no", "line"),
    )


def check_centroid_lines(lines: DataFrame, dimensions: int) -> DataFrame:
    """Add ``cluster_no``, ``center``, the raw ``labels`` text and a validation ``verdict``.

    Every coordinate must be followed by a comma, which detects truncation within the last one.
    """
    parsed = with_parsed(
        lines.withColumn("_fields", split("line", ",", dimensions + 1)),
        center=parse_leading_doubles("line", "_fields", dimensions),
        labels=get("_fields", dimensions),
    )
    is_valid = is_finite_vector("center", dimensions) & col("labels").isNotNull()
    return parsed.drop("_fields").withColumns(
        {
            "cluster_no": col("line_no").cast("int"),
            "verdict": when(is_valid, OK).otherwise("damaged"),
        }
    )


def parse_centroid_lines(
    lines: DataFrame, dimensions: int, rejects: RejectPolicy = SKIP_REJECTS
) -> DataFrame:
    """Return ``run_name, round_no, cluster_no, center, labels`` for the valid lines."""
    checked = check_centroid_lines(lines, dimensions)
    centroids = rejects.screen(checked, ["cluster_no", "center", "labels"])
    round_no = col("round_no").cast("int")
    return centroids.select("run_name", round_no, "cluster_no", "center", "labels")


def read_centroids(
    spark: SparkSession,
    path: str | Iterable[str],
    dimensions: int,
    rejects: RejectPolicy = SKIP_REJECTS,
) -> DataFrame:
    """Load the centroid files of one or more runs.

    Rows quarantined by ``rejects`` include the run, iteration and position of each malformed line.
    """
    return parse_centroid_lines(read_centroid_lines(spark, path), dimensions, rejects)


def list_centroid_files(spark: SparkSession, run_dir: str) -> dict[int, str]:
    """Return a run's centroid file paths keyed by iteration, including incomplete files."""
    names = filesystem.list_names(spark, run_dir)
    matches = (re.fullmatch(rf"{CENTROID_FILE_PREFIX}(-?\d+)", name) for name in names)
    return {int(match[1]): f"{run_dir}/{match[0]}" for match in matches if match}


def read_latest_model(
    spark: SparkSession, run_dir: str, k: int, dimensions: int
) -> np.ndarray:
    """Load the ``k`` centers from a run's latest complete centroid file, skipping truncated files."""
    files = list_centroid_files(spark, run_dir)

    def load_centroids(paths: Iterable[str]) -> DataFrame:
        parsed = parse_centroid_lines(read_centroid_lines(spark, paths), dimensions)
        return parsed.filter(col("cluster_no") < k)

    centroid_counts = load_centroids(files.values()).groupBy("round_no").count()
    latest_complete = (
        centroid_counts.filter(col("count") == k).orderBy(desc("round_no")).first()
    )
    if latest_complete is None:
        raise ModelError(f"{run_dir} has no centroid file with {k} whole lines")
    return collect_centers(
        load_centroids([files[latest_complete.round_no]]), dimensions
    )
