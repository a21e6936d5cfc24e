"""Approximate maximum inner product search using multi-index hashing.

Encoded rows are sharded randomly, so that clusters and duplicate vectors do not cause skew. Query
blocks are replicated to every shard, which retrieves all codes within a Hamming radius and reranks
their vectors. Only the top ``k`` rows per query and shard are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, sqrt

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.llm.arrays import from_binary, to_binary
from tallymeans.llm.hamming_codes import (
    BinaryEncoder,
    MultiIndexHash,
    fit_binary_encoder,
    calibrate_hamming_margin,
)
from tallymeans.llm.sampling import bounded_sample
from tallymeans.llm.scratch import store_step
from tallymeans.llm.tiles import JoinSide, map_tiles
from tallymeans.llm.vectors import infer_dimensions, is_valid_embedding, to_matrix
from tallymeans.operators.ranking import top_n_per_group

SHARD_ROWS = 65_536
SHARD_NUMBERS = 1 << 22
# Every shard is replicated per query block, so use the largest blocks that keep all cores busy.
FEWEST_QUERIES_PER_BLOCK = 256
QUERIES_PER_BLOCK = 32_768


def _deduplicate_by_id(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_embedding(dimensions)
    )
    grouped = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return grouped.agg(F.min("embedding").alias("embedding"))


def _with_binary_codes(
    rows: DataFrame, encoder: BinaryEncoder, *, are_queries: bool
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["embedding"], len(encoder.mean) - 1)
            codes = encoder.encode(vectors, are_queries=are_queries)
            yield batch.append_column(
                "code", to_binary(codes, np.arange(len(codes) + 1))
            )

    vector_type = rows.schema["embedding"].dataType.simpleString()
    schema = f"vec_id BIGINT, embedding {vector_type}, code BINARY"
    return store_step(rows.mapInArrow(encode_batches, schema))


def _search_shard(queries: pa.Table, shard: pa.Table, k: int, margin: int) -> pa.Table:
    def unpack_columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = to_matrix(rows["embedding"], len(rows["embedding"][0]))
        codes = from_binary(rows["code"], np.uint64)[0].reshape(rows.num_rows, -1)
        return rows["vec_id"].to_numpy(), vectors, codes

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and shard.num_rows:
        ids, vectors, codes = unpack_columns(shard)
        index = MultiIndexHash(codes)
        for query_id, query, query_code in zip(*unpack_columns(queries)):
            rows = index.search(query_code, k + 1, margin)
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this gives identical vectors exactly the same score.
            scores = (vectors.take(rows, axis=0) * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class NeighborIndex:
    """An index of encoded ``rows``, with their encoder (``coder``) and its training ``sample``."""

    rows: DataFrame
    coder: BinaryEncoder
    sample: np.ndarray

    def search(
        self, queries: DataFrame, k: int = 20, recall: float = 0.97
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have the same schema and are filtered the same way as indexed rows. ``score`` is
        the inner product in double precision, with ties broken by the smaller id. A query never
        matches its own id, and gets fewer than ``k`` rows only if no more exist. The Hamming radius
        is calibrated to reach the target ``recall`` on the sample.
        """
        require_at_least(1, k=k)
        dimensions = self.sample.shape[1]
        margin = calibrate_hamming_margin(self.coder, self.sample, k, recall)
        encoded = _with_binary_codes(
            _deduplicate_by_id(queries, dimensions), self.coder, are_queries=True
        )
        row_weight = max(1 / SHARD_ROWS, dimensions / SHARD_NUMBERS)
        queries_per_core = (
            encoded.count() / queries.sparkSession.sparkContext.defaultParallelism
        )
        block_size = min(
            QUERIES_PER_BLOCK,
            1 / row_weight,
            max(FEWEST_QUERIES_PER_BLOCK, queries_per_core),
        )
        candidates = map_tiles(
            JoinSide(
                encoded.withColumn("cell", lit(0)), col("vec_id"), lit(1 / block_size)
            ),
            JoinSide(
                self.rows.withColumn("cell", lit(0)), col("vec_id"), lit(row_weight)
            ),
            partial(_search_shard, k=k, margin=margin),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
        top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def build_neighbor_index(
    embeddings: DataFrame,
    bits: int = 128,
    sample_size: int = 16_384,
    seed: int = DEFAULT_SEED,
) -> NeighborIndex:
    """Build an index over ``vec_id`` and ``embedding`` using binary codes of ``bits`` bits.

    The rotation is learned from at most ``sample_size`` vectors. A row is dropped if its id is
    null, or if its vector is null, zero, not of the inferred dimension, or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the minimum vector. Other columns are
    ignored, and empty input gives an index that returns no matches.
    """
    require_at_least(1, sample_size=sample_size)
    if bits < 64 or bits % 64:
        raise ValueError(f"bits must be a positive multiple of 64, not {bits!r}")
    dimensions = infer_dimensions(embeddings)
    rows = store_step(_deduplicate_by_id(embeddings, dimensions))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_norm = rows.agg(sqrt(F.max(squared_norm))).first()[0] or 1.0
    sample = bounded_sample(rows, "vec_id", sample_size, seed).toArrow()
    sample = to_matrix(sample["embedding"], dimensions)
    encoder = fit_binary_encoder(sample, max_norm, bits, seed)
    return NeighborIndex(
        _with_binary_codes(rows, encoder, are_queries=False), encoder, sample
    )
