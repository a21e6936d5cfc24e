"""Cluster assignment files: text lines ``id,<TAB>x1,...,xd,label``, ordered by cluster.

Cluster ids in the files are 1-based, while ``cluster_no`` is 0-based. A run stores the assignments
for round ``t`` in the directory ``iteration<t>``.
"""

import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from tallymeans.functions.fields import format_vector
from tallymeans.sources import filesystem
from tallymeans.sources.lines import read_lines, write_lines
from tallymeans.sources.point_files import check_points
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy

MEMBER_FOLDER_PREFIX = "iteration"


def format_point() -> Column:
    """Format ``features`` and ``label`` as ``x1,...,xd,label``. A null label is left blank."""
    label = coalesce(col("label").cast("string"), lit(""))
    return concat(format_vector("features"), lit(","), label)


def format_member_line(point: Column) -> Column:
    """Build an assignment line from ``cluster_no`` and the formatted point."""
    return concat((col("cluster_no") + 1).cast("string"), lit(",\t"), point).alias(
        "line"
    )


def order_by_cluster(assignments: DataFrame) -> DataFrame:
    """Sort by cluster. The sort key includes ``id`` so that large clusters do not cause skew."""
    return assignments.orderBy("cluster_no", "id")


def write_assignments(
    assignments: DataFrame, path: str, point: Column | None = None
) -> None:
    """Write assignments to a new directory, with file names sorting in ascending cluster order.

    ``point`` is the formatted point and defaults to :func:`format_point`. Each task writes one file
    per cluster, in a single pass with no shuffle. The directory is published atomically.
    """
    spark = assignments.sparkSession
    filesystem.require_path_absent(spark, path)
    lines = assignments.select(
        "cluster_no", format_member_line(format_point() if point is None else point)
    )
    with filesystem.staging_folder(
        spark, posixpath.dirname(path.rstrip("/"))
    ) as staging_dir:
        lines.write.partitionBy("cluster_no").text(f"{staging_dir}/clusters")
        filesystem.make_folder(spark, f"{staging_dir}/members")
        for partition in filesystem.list_names(spark, f"{staging_dir}/clusters"):
            prefix = f"{staging_dir}/members/part-{int(partition.removeprefix('cluster_no=')):010d}"
            for part_file in filesystem.list_names(
                spark, f"{staging_dir}/clusters/{partition}"
            ):
                target = prefix + part_file.removeprefix("part")
                filesystem.rename(
                    spark, f"{staging_dir}/clusters/{partition}/{part_file}", target
                )
        filesystem.rename(spark, f"{staging_dir}/members", path)


def member_folder_path(run_dir: str, round_no: int | str) -> str:
    """Return the path of a round's assignment directory."""
    return f"{run_dir}/{MEMBER_FOLDER_PREFIX}{round_no}"


def write_round_lines(lines: DataFrame, run_dir: str) -> None:
    """Write ``round_no, line`` in one job, then move each round's directory into ``run_dir``."""
    spark = lines.sparkSession
    with filesystem.staging_folder(spark, run_dir) as staging_dir:
        write_lines(lines, f"{staging_dir}/rounds", partition_by=["round_no"])
        for partition in filesystem.list_names(spark, f"{staging_dir}/rounds"):
            target = member_folder_path(run_dir, partition.removeprefix("round_no="))
            filesystem.rename(spark, f"{staging_dir}/rounds/{partition}", target)


def list_rounds(spark: SparkSession, run_dir: str) -> list[int]:
    """Return the round numbers that have an assignment directory, in ascending order."""
    names = filesystem.list_names(spark, run_dir)
    matches = (re.fullmatch(rf"{MEMBER_FOLDER_PREFIX}(-?\d+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


def read_round_lines(
    spark: SparkSession, run_dir: str, round_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Read a run's assignment files as ``round_no, line``, optionally for selected rounds only."""
    rounds = list_rounds(spark, run_dir) if round_numbers is None else round_numbers
    lines = read_lines(
        spark, [member_folder_path(run_dir, round_no) for round_no in rounds]
    )
    dir_name = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    round_no = substr(dir_name, lit(len(MEMBER_FOLDER_PREFIX) + 1)).cast("int")
    return lines.select(round_no.alias("round_no"), "line")


def _strip_cluster_id() -> Column:
    return substr("line", instr("line", ",") + 1)


def saved_point_text() -> Column:
    """Extract the point text from an assignment ``line``."""
    return regexp_replace(_strip_cluster_id(), r"\A[\t ]+", "")


def check_members(lines: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Validate assignment lines, adding ``cluster_no``, ``features``, ``label`` and ``verdict``.

    Verdicts are the same as for labeled points, plus ``cluster`` if the id is not in 1 to ``k``.
    """
    checked_df = check_points(
        lines.withColumn("_point", _strip_cluster_id()), dimensions, column="_point"
    )
    id_text = substring_index("line", ",", 1)
    cluster_id = id_text.try_cast("int")
    is_valid_id = cluster_id.between(1, k) & (cluster_id.cast("string") == id_text)
    verdict = when(is_valid_id | (col("verdict") != OK), col("verdict")).otherwise(
        "cluster"
    )
    return checked_df.drop("_point").withColumns(
        {"cluster_no": when(is_valid_id, cluster_id - 1), "verdict": verdict}
    )


def parse_members(
    lines: DataFrame,
    k: int,
    dimensions: int,
    reject_policy: RejectPolicy = SKIP_REJECTS,
) -> DataFrame:
    """Return valid assignment lines with ``cluster_no``, ``features`` and ``label`` added."""
    return reject_policy.screen(
        check_members(lines, k, dimensions), ["cluster_no", "features", "label"]
    )


def read_assignments(
    spark: SparkSession,
    run_dir: str,
    k: int,
    dimensions: int,
    reject_policy: RejectPolicy = SKIP_REJECTS,
) -> DataFrame:
    """Read ``round_no, cluster_no, features, label`` from all saved rounds, even if incomplete."""
    assignments = parse_members(
        read_round_lines(spark, run_dir), k, dimensions, reject_policy
    )
    return assignments.select("round_no", "cluster_no", "features", "label")
