"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import TallymeansError
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.functions.text import SPLIT_RULES
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS
from tallymeans.plans import clustering_jobs, run_audits, saved_runs, word_jobs
from tallymeans.queries.catalog import all_queries
from tallymeans.session import build_session
from tallymeans.sources import filesystem
from tallymeans.sources.count_files import STYLES
from tallymeans.sources.lines import read_lines
from tallymeans.sources.member_files import read_round_lines

log = logging.getLogger("tallymeans")

QUERIES = all_queries()


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


# Argument names match the parameter names of the job functions they are passed to.
ARGUMENTS = {
    "source": {"help": "a text file, a folder of them or a glob"},
    "output": {"help": "a folder that does not exist yet"},
    "run": {"help": "the output folder of kmeans-partition"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "k": {"type": _int_at_least(1), "help": "the number of clusters"},
    "dimensions": {"type": _int_at_least(1), "help": "the numbers per point"},
    "max_rounds": {
        "type": _int_at_least(0),
        "nargs": "?",
        "default": DEFAULT_MAX_ROUNDS,
        "help": "the last round to run (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of all random draws",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad line instead of quarantining it",
    },
    "--n-init": {
        "type": _int_at_least(1),
        "default": 1,
        "help": "keep the best of so many fits",
    },
    "--limit": {
        "type": _int_at_least(1),
        "default": 10,
        "help": "the number of words to list",
    },
    "--rule": {
        "choices": SPLIT_RULES,
        "default": "space",
        "help": "how lines are cut into words",
    },
    "--style": {
        "choices": tuple(STYLES),
        "default": "pair",
        "help": "(word,n) or word<TAB>n",
    },
}


def _run_sample_command(spark: SparkSession, **arguments) -> DataFrame:
    return (
        clustering_jobs.run_sample_job(spark, **arguments).summary(spark).drop("start")
    )


def _run_predict_command(spark: SparkSession, source: str, **arguments) -> DataFrame:
    predictions_df = clustering_jobs.run_predict_job(
        read_lines(spark, source), **arguments
    )
    return predictions_df.groupBy("cluster_no").count().orderBy("cluster_no")


def _run_audit_command(spark: SparkSession, run: str, **arguments) -> DataFrame:
    return run_audits.audit_rounds(read_round_lines(spark, run), **arguments)


def _run_word_count_command(spark: SparkSession, **arguments) -> None:
    word_jobs.run_word_count_job(spark, **arguments)


def _run_query_command(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> None:
    filesystem.require_path_absent(spark, output)
    QUERIES[name].run(spark, data_dir).write.parquet(output)


# Maps each command name to (job function, argument names, help text).
COMMANDS = {
    "kmeans-partition": (
        clustering_jobs.run_partition_job,
        "source output k dimensions max_rounds --seed --strict",
        "cluster labeled points from a random partition and save every round",
    ),
    "kmeans-sample": (
        _run_sample_command,
        "source output k dimensions max_rounds --seed --strict",
        "cluster points from a random sample of them and save the final centers",
    ),
    "kmeans-auto": (
        clustering_jobs.run_auto_job,
        "source output k dimensions --n-init --seed --strict",
        "cluster CSV records with default settings and label every one",
    ),
    "resume": (
        saved_runs.resume_run,
        "run k dimensions max_rounds --strict",
        "finish a stopped kmeans-partition run",
    ),
    "audit": (
        _run_audit_command,
        "run k dimensions",
        "check the saved rounds of a run",
    ),
    "predict": (
        _run_predict_command,
        "run source output k dimensions --strict",
        "label points with the newest whole model of a run",
    ),
    "word-count": (
        _run_word_count_command,
        "source output --rule --style",
        "count words and save the counts",
    ),
    "top-words": (
        word_jobs.run_top_words_job,
        "source output --limit",
        "save word counts and list the most frequent words, the most frequent last",
    ),
    "query": (
        _run_query_command,
        "name data_dir output",
        "run a ready-made query and save it as Parquet",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "tallymeans", description="K-means and word counts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names, help_text) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report as tab-separated values and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    job, spark = arguments.pop("job"), build_session()
    start_time = time.monotonic()
    try:
        report_df = job(spark, **arguments)
    except (TallymeansError, OSError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if report_df is not None:
        print(*report_df.columns, sep="\t")
        for row in report_df.toLocalIterator():
            print(*row, sep="\t")
    log.info("finished in %.1f s", time.monotonic() - start_time)
    return 0
