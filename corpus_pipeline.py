"""Four-stage pipeline that turns raw documents into a training sequence layout.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory
and ``docs`` is the output of the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tallymeans.llm.jaccard_join import drop_near_duplicates
from tallymeans.llm.queries import (
    train_quality_model_from_labels,
    build_sequence_layout,
)
from tallymeans.llm.substring_dedup import remove_duplicate_spans
from tallymeans.sources.tables import save_table, table_path
from tallymeans.sources.workspace import results_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier from labeled documents and drop the documents it rejects."""
    return train_quality_model_from_labels(spark, docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard threshold on five-word shingles), keeping the first."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that also occur in an earlier document."""
    deduplicated_df = remove_duplicate_spans(docs, min_bytes=50)
    return deduplicated_df.withColumn("n_chars", char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is saved to a new directory under ``spark.checkpoint.dir``. Null text is
    treated as empty and stays null, extra columns are passed through until the packing stage, and
    empty input produces empty output.
    """
    output_dir = results_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope():
            docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
