"""Streaming queries, each replaying a table's history in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.operators.points import select_features
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import center_columns
from tallymeans.sources.centroid_files import joined_labels
from tallymeans.sources.workspace import results_folder
from tallymeans.streaming.arrivals import replay
from tallymeans.streaming.online import DailyKMeans, DecayingKMeans
from tallymeans.streaming.points import DriftMonitor, PointLabeler, RunningClusterMeans
from tallymeans.streaming.words import (
    DailyTopWords,
    LineDeduplicator,
    RunningWordCounts,
)


def _to_points(specimens: DataFrame) -> DataFrame:
    passthrough_columns = ("label", "measured_at", "received_at")
    return select_features(
        specimens, inputs.MEASURES, "specimen_id", *passthrough_columns
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over streaming text, splitting on single spaces."""
    job = RunningWordCounts(spark, results_folder(spark, "stream_word_count"))
    return replay(job, data_dir, "text_lines")


STREAM_WORD_COUNT_SQL = f"SELECT word, n FROM {sql.SPACE_COUNTS}"


def stream_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and words per folder, deduplicating redelivered lines."""
    job = LineDeduplicator(spark, results_folder(spark, "stream_redelivered_lines"))
    return replay(job, data_dir, "text_lines")


STREAM_REDELIVERED_LINES_SQL = f"""
SELECT folder, count(*) AS n_lines, coalesce(sum(len({sql.WHITESPACE_SPLIT})), 0)::BIGINT AS n_words
FROM (SELECT DISTINCT file_id, line_no, folder, line FROM {sql.TEXT}) GROUP BY folder
"""


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per day, excluding late lines and those with no event time."""
    job = DailyTopWords(spark, results_folder(spark, "stream_daily_top_words"))
    return replay(job, data_dir, "text_lines")


_DAILY_COUNTS = f"""(
    SELECT written_at::DATE AS event_day, word, count(*) AS n FROM {sql.WORDS}
    WHERE received_at <= written_at + INTERVAL 24 HOURS GROUP BY ALL)"""
STREAM_DAILY_TOP_WORDS_SQL = f"""
SELECT event_day, place, word, n FROM {sql.top_ten_words(_DAILY_COUNTS, "event_day")}
"""


def stream_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streaming point lines and assign them to clusters, quarantining invalid lines."""
    folder = results_folder(spark, "stream_assign_points")
    job = PointLabeler(spark, folder, inputs.model(spark, data_dir, "k3"))
    return replay(job, data_dir, "point_lines", order_by="line_id")


STREAM_ASSIGN_POINTS_SQL = f"""
SELECT line_id, cluster_no, distance, label FROM {sql.members(sql.cross_join_models(sql.LABELED_POINTS, "k3"))}
"""


def stream_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the size, mean and labels of five clusters as specimens arrive."""
    folder = results_folder(spark, "stream_cluster_means")
    job = RunningClusterMeans(spark, folder, inputs.model(spark, data_dir, "k5"))
    means = replay(job, data_dir, "specimens", prepare=_to_points)
    return means.select("cluster_no", "n", *center_columns(), joined_labels())


STREAM_CLUSTER_MEANS_SQL = f"""
SELECT cluster_no, count(*) AS n, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3, avg(x4) AS c4,
       {sql.LABEL_SET} AS labels
FROM {sql.specimen_members("k5")} GROUP BY cluster_no
"""


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily specimen drift against a fixed model, updating results as late data arrives."""
    folder = results_folder(spark, "stream_cluster_drift")
    job = DriftMonitor(spark, folder, inputs.model(spark, data_dir, "k3"))
    return replay(job, data_dir, "specimens", prepare=_to_points)


STREAM_CLUSTER_DRIFT_SQL = f"""
SELECT measured_at::DATE AS event_day, cluster_no, count(*) AS n,
       count(*) FILTER (received_at > measured_at + INTERVAL 24 HOURS) AS n_late,
       avg(distance) AS mean_distance, list_distance({sql.mean("f")}, c) AS shift
FROM {sql.specimen_members("k3")} WHERE measured_at IS NOT NULL GROUP BY event_day, cluster_no, c
"""


def stream_kmeans_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means incrementally by arrival date and return the model state after each day."""
    folder = results_folder(spark, "stream_kmeans_daily")
    job = DailyKMeans(spark, folder, inputs.model(spark, data_dir, "k3"))
    daily_models = replay(job, data_dir, "specimens", prepare=_to_points)
    return daily_models.select(
        "arrival_day", "cluster_no", "n", "total_n", *center_columns()
    )


STREAM_KMEANS_DAILY_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT id, f, received_at::DATE AS arrival_day,
           dense_rank() OVER (ORDER BY arrival_day) AS model_name
    FROM {sql.SPECIMENS}),
days AS (
    SELECT 0::BIGINT AS day_no, cluster_no, 0::BIGINT AS n, 0::BIGINT AS total_n, c
    FROM {sql.supplied_centers("k3")}
    UNION ALL (
        WITH live AS (
            SELECT day_no + 1 AS model_name, cluster_no, total_n, c FROM days
            WHERE day_no < (SELECT max(model_name) FROM points)),
        new AS (
            SELECT cluster_no, count(*) AS n, {sql.mean("f")} AS mean
            FROM {sql.members("points", "live")} GROUP BY 1)
        SELECT model_name, cluster_no, coalesce(n, 0), total_n + coalesce(n, 0),
               if(n IS NULL, c,
                  list_transform(c, lambda x, i: (x * total_n + mean[i] * n) / (total_n + n)))
        FROM live LEFT JOIN new USING (cluster_no)))
SELECT arrival_day, cluster_no, n, total_n, {sql.columns("c", "c")}
FROM days JOIN (SELECT DISTINCT model_name AS day_no, arrival_day FROM points) USING (day_no)
"""


def stream_kmeans_forgetful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decaying k-means model after each batch, reseeding three initially empty clusters."""
    folder = results_folder(spark, "stream_kmeans_forgetful")
    job = DecayingKMeans(spark, folder, inputs.model(spark, data_dir, "gaps"))
    batch_models = replay(job, data_dir, "specimens", prepare=_to_points, batches=5)
    update_columns = [*center_columns(), "shift", "revived"]
    return batch_models.select(
        "batch_no", "cluster_no", "n", "inertia", "weight", *update_columns
    )
