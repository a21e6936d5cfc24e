"""Restore text files from archive tables that store one row per line.

The jobs read folders of text files. These functions write a table's lines to such a folder in
scratch space and return its path. Lines are written as is, except that null (unreadable)
lines become blank lines where positions or row counts must be preserved.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, concat_ws, lag, lit, repeat

from tallymeans.sources.centroid_files import CENTROID_FILE_PREFIX, run_folder_name
from tallymeans.sources.lines import write_lines, write_whole_files
from tallymeans.sources.member_files import write_round_lines
from tallymeans.sources.workspace import scratch_folder


def restore_text(lines: DataFrame, *, keep_unreadable: bool = False) -> str:
    """Restore lines to a folder of text files. Nulls are dropped, or left blank if ``keep_unreadable``."""
    folder = f"{scratch_folder(lines.sparkSession)}/text"
    write_lines(
        lines if keep_unreadable else lines.filter(col("line").isNotNull()), folder
    )
    return folder


def restore_count_runs(lines: DataFrame) -> str:
    """Restore ``run_id, style, line`` as word count files partitioned by run and style."""
    root = f"{scratch_folder(lines.sparkSession)}/runs"
    write_lines(lines, root, partition_by=["run_id", "style"])
    return root


def restore_member_folders(lines: DataFrame, run_dir: str | None = None) -> str:
    """Restore ``round_no, line`` as a run's cluster member folders, under ``run_dir`` if given."""
    run_dir = run_dir or scratch_folder(lines.sparkSession)
    write_round_lines(lines, run_dir)
    return run_dir


def restore_centroid_files(lines: DataFrame, root: str | None = None) -> str:
    """Restore ``run_name, round_no, line_no, line`` as ``<root>/<run_name>/centroid<round_no>``."""
    root = root or scratch_folder(lines.sparkSession)
    file_window = Window.partitionBy("run_name", "round_no").orderBy("line_no")
    missing_line_count = (
        col("line_no") - lag("line_no", default=-1).over(file_window) - 1
    )
    line = concat_ws("", repeat(lit("\n"), missing_line_count.cast("int")), "line")
    file_path = concat(
        "run_name", lit(f"/{CENTROID_FILE_PREFIX}"), col("round_no").cast("string")
    )

    def escape_path(path: str) -> str:
        run_name, _, file_name = path.rpartition("/")
        return f"{run_folder_name(run_name)}/{file_name}"

    files = lines.select(file_path.alias("file"), "line_no", line.alias("line"))
    write_whole_files(files, root, escape_path)
    return root
