"""Queries that run the operators on a directory of Parquet tables, given ``(spark, data_dir)``.

Large outputs, such as texts and token ids, are reported as digests. Where all or part of a result
can be expressed in plain SQL, the equivalent DuckDB statement is defined next to the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tallymeans.llm.byte_bpe import decode_ids, encode_texts, read_vocabulary
from tallymeans.llm.class_model import train_class_model
from tallymeans.llm.embedding_dedup import near_duplicate_vectors
from tallymeans.llm.jaccard_join import jaccard_groups
from tallymeans.llm.neighbor_search import build_neighbor_index
from tallymeans.llm.packing import pack_sequences, tokenize_and_chunk
from tallymeans.llm.quality import QualityModel, train_quality_model
from tallymeans.llm.sampling import is_held_out
from tallymeans.llm.substring_dedup import mark_duplicate_spans, remove_spans
from tallymeans.llm.tokenizing import resolve_tokenizer_path
from tallymeans.llm.url_filter import apply_url_rules
from tallymeans.sources.tables import read_table, create_local_df, table_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, duplicate group and keep flag."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_neighbor_index(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return pack_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences using best-fit bin packing."""
    return build_sequence_layout(read_table(spark, data_dir, "documents", spread=True))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def train_quality_model_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on a two-thirds split of ``docs``, using only positive labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_quality_model(
        docs.filter(~is_held_out(QUALITY_FOLDS)), labels.filter("quality = 1")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality by positive-unlabeled learning."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    score = train_quality_model_from_labels(spark, docs, data_dir).score("text")
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    scored_df = docs.select("doc_id", held_out, score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans (50+ bytes) and hash the remaining text."""
    marked_df = mark_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    content = coalesce("doc.text", lit("")).cast("binary")
    spans = col("spans")
    removed_bytes = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return marked_df.select(
        "doc.doc_id",
        length(content).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(remove_spans(content, spans), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page URL's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules = create_local_df(
        spark, "verdict STRING, host STRING, path STRING", URL_RULES
    )
    return apply_url_rules(spark.read.parquet(table_path(data_dir, "pages")), rules)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url
    FROM pages
),
urls AS (
    SELECT page_id, url.path,
        translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, urls.host, urls.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) best ON true
"""


def byte_token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents", spread=True), vocabulary
    )
    ids = col("ids")
    return encoded_df.select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(decode_ids(ids, vocabulary), 256).alias("decoded_sha256"),
    )
