"""Find near-duplicate embeddings using quantized codes from :mod:`tallymeans.llm.rotated_codes`.

Each distinct vector is *indexed* in its nearest cell and, as a *query*, probes every cell that a
distance bound cannot prune, so all pairs that reach the threshold are compared. A query is sent
once per *cell group*, with a bitmask of the cells it probes in that group.

The first pass shuffles only codes and int8 sketches. A pair is a *candidate* if its upper
confidence bound reaches the threshold. The second pass shuffles the few full vectors in candidate
pairs and verifies those pairs exactly. Tasks return edge counts and spanning edges, never all pairs.

Large groups need no pairwise comparisons. Identical vectors are deduplicated first, and vectors
within half the threshold angle of their centroid (the cell's *core*) are linked by the triangle
inequality.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED, row_hash
from tallymeans.llm.arrays import from_binary, from_lists, to_binary, to_lists
from tallymeans.llm.components import (
    connected_components,
    merge_labels,
    with_component_ids,
)
from tallymeans.llm.rotated_codes import (
    MAX_SCORE_ELEMENTS,
    QuantizedCodes,
    Quantizer,
    find_cells_to_probe,
    fit_quantizer,
    dequantize_sketches,
    find_nearest_cells,
    quantize_sketches,
)
from tallymeans.llm.sampling import bounded_sample
from tallymeans.llm.scratch import store_step
from tallymeans.llm.tiles import JoinSide, map_tiles
from tallymeans.llm.vectors import (
    infer_dimensions,
    normalize_rows,
    is_valid_embedding,
    to_matrix,
)
from tallymeans.sources.workspace import keeping_only_result

CELL_ROWS = 512
SAMPLE_ROWS_PER_CELL = 8
MASK = np.dtype("<i4")
DISTRICT_CELLS = 8 * MASK.itemsize
TILE_RESIDENT_NUMBERS = 1 << 18
TILE_VISITOR_NUMBERS = 1 << 20
ESTIMATED_PAIRS = 1 << 20
RECOMPUTED_NUMBERS = 1 << 20
# Two hashes of a vector serve as its join key.
DIGEST = ["tag", "check"]


def _get_digest_columns() -> list[Column]:
    return [row_hash(seed, "embedding").alias(name) for seed, name in enumerate(DIGEST)]


def _count_cell_groups(centers: np.ndarray) -> int:
    return math.ceil(len(centers) / DISTRICT_CELLS)


def _compute_probe_masks(
    unit_vectors: np.ndarray,
    home: np.ndarray,
    in_core: np.ndarray,
    centers: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a bitmask of the cells to probe for each vector and cell group."""
    masks = np.zeros((len(unit_vectors), _count_cell_groups(centers)), MASK)
    rows = np.arange(len(unit_vectors))
    for chunk in np.array_split(
        rows, len(unit_vectors) * len(centers) // MAX_SCORE_ELEMENTS + 1
    ):
        probed = find_cells_to_probe(
            unit_vectors[chunk], home[chunk], centers, threshold
        )
        # Core vectors skip their own cell, where probing would only add pairs within the core.
        probed[np.arange(len(chunk)), home[chunk]] = ~in_core[chunk]
        packed = np.packbits(probed, axis=1, bitorder="little")
        masks.view(np.uint8)[chunk, : packed.shape[1]] = packed
    return masks


def _is_probed(cells: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return whether the bits for ``cells`` are set in the ``masks`` of their cell groups."""
    return (masks >> (cells % DISTRICT_CELLS) & 1).astype(bool)


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, threshold: float
) -> Iterator[pa.RecordBatch]:
    centers = quantizer.centers
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    core_thresholds = half_angle_cosine * np.linalg.norm(centers, axis=1)
    for batch in batches:
        vectors = normalize_rows(to_matrix(batch["embedding"], centers.shape[1]))
        cell_ids = find_nearest_cells(vectors, centers)
        offsets = np.arange(len(vectors) + 1)
        in_core = np.vecdot(vectors, centers[cell_ids]) > core_thresholds[cell_ids]
        probe_masks = _compute_probe_masks(
            vectors, cell_ids, in_core, centers, threshold
        )
        codes = quantizer.encode(vectors, cell_ids)
        yield pa.record_batch(
            {
                **dict(zip(batch.column_names, batch.columns)),
                "home": cell_ids,
                "in_core": in_core,
                "visits": to_lists(probe_masks.ravel(), offsets * probe_masks.shape[1]),
                "sketch": to_binary(quantize_sketches(vectors), offsets),
                "bits": to_binary(codes.bits, offsets),
                "radius": codes.radius,
                "alignment": codes.alignment,
            }
        )


class _TileMatcher(NamedTuple):
    """Matches queries against indexed vectors within one tile of a cell group."""

    quantizer: Quantizer
    threshold: float
    sigmas: float

    def _undecided(self, queries: pa.Table, indexed: pa.Table) -> Iterator[np.ndarray]:
        """Yield the (query, indexed) row indices of candidate pairs in bounded batches."""
        if not queries.num_rows or not indexed.num_rows:
            return
        sketches = from_binary(queries["sketch"], np.int8)[0].reshape(
            queries.num_rows, -1
        )
        bits = from_binary(indexed["bits"])[0].reshape(indexed.num_rows, -1)
        codes = QuantizedCodes(
            bits, indexed["radius"].to_numpy(), indexed["alignment"].to_numpy()
        )
        masks = queries["mask"].to_numpy()
        cell_ids = indexed["home"].to_numpy()
        for cell in np.unique(cell_ids):
            query_rows, cell_rows = np.flatnonzero(
                _is_probed(cell, masks)
            ), np.flatnonzero(cell_ids == cell)
            estimate = self.quantizer.estimator(
                QuantizedCodes(*(field[cell_rows] for field in codes)), cell
            )
            batch_size = ESTIMATED_PAIRS // max(len(cell_rows), sketches.shape[1]) + 1
            for start in range(0, len(query_rows), batch_size):
                vectors, rounding_error = dequantize_sketches(
                    sketches[query_rows[start : start + batch_size]]
                )
                cosines, std_errors = estimate(vectors)
                is_candidate = (
                    cosines + self.sigmas * std_errors
                    >= self.threshold - rounding_error
                )
                query_idx, candidate_idx = np.divmod(
                    np.flatnonzero(is_candidate), len(cell_rows)
                )
                pairs = np.stack(
                    (query_rows[start + query_idx], cell_rows[candidate_idx])
                )
                num_chunks = (
                    len(query_idx) * sketches.shape[1] // RECOMPUTED_NUMBERS + 1
                )
                yield from np.array_split(pairs, num_chunks, axis=1)

    def screen(self, queries: pa.Table, indexed: pa.Table) -> pa.Table:
        """Return the ``cell`` and ``tag`` of vectors in candidate pairs, ignoring self-matches."""
        combined = pa.concat_tables(
            side.select(["cell", "tag"]) for side in (queries, indexed)
        )
        hashes = combined["tag"].to_numpy()
        is_candidate = np.zeros(combined.num_rows, dtype=bool)
        for query_idx, candidate_idx in self._undecided(queries, indexed):
            pairs = np.stack((query_idx, candidate_idx + queries.num_rows))
            is_candidate[pairs[:, hashes[pairs[0]] != hashes[pairs[1]]]] = True
        return combined.filter(is_candidate)

    def link(self, queries: pa.Table, indexed: pa.Table) -> pa.Table:
        """Verify candidates; return each matched vector's ``links`` count and root ``partner``."""
        columns = [*DIGEST, "node", "copies", "embedding", "home", "visits"]
        combined = pa.concat_tables(side.select(columns) for side in (queries, indexed))
        hashes, copies, cell_ids = (
            combined[name].to_numpy() for name in ("tag", "copies", "home")
        )
        vectors = normalize_rows(
            to_matrix(combined["embedding"], self.quantizer.centers.shape[1])
        )
        masks = from_lists(combined["visits"])[0].reshape(
            -1, _count_cell_groups(self.quantizer.centers)
        )
        degrees = np.zeros(combined.num_rows, np.int64)
        labels = np.arange(combined.num_rows)
        for src, candidate_idx in self._undecided(queries, indexed):
            dst = candidate_idx + queries.num_rows
            # Vectors that probe each other's cells are paired twice, so count only one direction.
            is_mutual = _is_probed(
                cell_ids[src], masks[dst, cell_ids[src] // DISTRICT_CELLS]
            )
            keep = (hashes[src] < hashes[dst]) | ~is_mutual
            keep[keep] = (
                np.vecdot(vectors[src[keep]], vectors[dst[keep]]) >= self.threshold
            )
            src, dst = src[keep], dst[keep]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            labels = merge_labels(labels, src, dst)
        nodes = combined.select([*DIGEST, "node"]).append_column("links", [degrees])
        return nodes.append_column("partner", combined["node"].take(labels)).filter(
            degrees > 0
        )


def _build_join_sides(
    queries: DataFrame, indexed: DataFrame, row_size: float
) -> tuple[JoinSide, JoinSide]:
    """Build both sides of the tiled join, with ``row_size`` measured in numeric elements."""
    return (
        JoinSide(queries, col("tag"), lit(row_size / TILE_VISITOR_NUMBERS)),
        JoinSide(indexed, col("tag"), lit(row_size / TILE_RESIDENT_NUMBERS)),
    )


def _find_similar_pairs(encoded: DataFrame, matcher: _TileMatcher) -> DataFrame:
    centers = matcher.quantizer.centers
    dimensions = centers.shape[1]
    # Tiles are keyed by ``cell``, which here holds the cell group id.
    cell_group = expr(f"home DIV {DISTRICT_CELLS}")
    sketches = encoded.select(
        "tag", "sketch", posexplode("visits").alias("cell", "mask")
    )
    sketches = sketches.filter("mask != 0").withColumn(
        "cell", col("cell").cast("bigint")
    )
    codes = encoded.select(
        "tag", "bits", "radius", "alignment", "home", cell_group.alias("cell")
    )
    approx_sides = _build_join_sides(sketches, codes, dimensions / 4)
    candidates = map_tiles(
        *approx_sides, matcher.screen, "cell BIGINT, tag BIGINT"
    ).distinct()
    candidates = store_step(
        candidates.join(encoded, "tag").withColumn("mask", expr("visits[cell]"))
    )
    queries = candidates.filter("mask != 0")
    indexed = candidates.filter(cell_group == col("cell"))
    tile_matches = map_tiles(
        *_build_join_sides(queries, indexed, dimensions + _count_cell_groups(centers)),
        matcher.link,
        "tag BIGINT, check BIGINT, node BIGINT, links BIGINT, partner BIGINT",
    )
    core_rows = encoded.filter("in_core")
    core_stats = core_rows.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("node").alias("partner")
    )
    # Safe to broadcast: there is at most one core per cell, and the sample size caps the cell count.
    core_matches = core_rows.join(broadcast(core_stats), "home")
    core_matches = core_matches.selectExpr(*DIGEST, "node", "size - copies", "partner")
    exact_matches = encoded.filter("copies > 1").selectExpr(
        *DIGEST, "node", "copies - 1", "node"
    )
    return tile_matches.union(core_matches).union(exact_matches)


@keeping_only_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    sigmas: float = 5.0,
    sample_size: int = 65_536,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding`` row.

    Rows are linked only if their double-precision cosine similarity is at least ``threshold``.
    Cells are fitted on at most ``sample_size`` vectors. Every qualifying pair is compared regardless
    of fit quality, which takes nearly quadratic work on uniformly distributed vectors. Confidence
    bounds are ``sigmas`` standard errors wide. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true when it equals ``vec_id``.

    A row has no links if its id is null, or if its vector is null, zero, not of the inferred
    dimension, or contains a null or non-finite value. Duplicate rows link to each other. Other
    columns are ignored, and empty input returns no rows.
    """
    require_at_least(SAMPLE_ROWS_PER_CELL, sample_size=sample_size)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    df = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    dimensions = infer_dimensions(df)
    is_valid = col("vec_id").isNotNull() & is_valid_embedding(dimensions)
    distinct = df.filter(is_valid).groupBy("embedding")
    distinct = distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    distinct = store_step(distinct.select("*", *_get_digest_columns()))

    sample = bounded_sample(distinct, "tag", sample_size, seed).toArrow()["embedding"]
    num_cells = min(
        math.ceil(distinct.count() / CELL_ROWS), sample_size // SAMPLE_ROWS_PER_CELL
    )
    vectors = normalize_rows(to_matrix(sample, dimensions))
    quantizer = fit_quantizer(vectors, num_cells, threshold, seed)
    encoded = distinct.mapInArrow(
        partial(_quantize_batches, quantizer=quantizer, threshold=threshold),
        f"{distinct.schema.toDDL()}, home BIGINT, in_core BOOLEAN, visits ARRAY<INT>, "
        "sketch BINARY, bits BINARY, radius FLOAT, alignment FLOAT",
    )
    matches = store_step(
        _find_similar_pairs(
            store_step(encoded), _TileMatcher(quantizer, threshold, sigmas)
        )
    )

    degrees = matches.groupBy(*DIGEST, "node").agg(F.sum("links").alias("n_links"))
    valid_df = (
        df.filter(is_valid)
        .select("vec_id", *_get_digest_columns())
        .join(degrees, DIGEST, "left")
    )
    valid_df = store_step(valid_df.drop(*DIGEST))
    edges = (
        matches.select("node", "partner")
        .union(valid_df.select("node", "vec_id"))
        .toDF("a", "b")
    )
    clustered = with_component_ids(valid_df, "vec_id", connected_components(edges))
    invalid_df = df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return (
        clustered.select(
            "vec_id", zeroifnull("n_links").alias("n_links"), "component_id"
        )
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )
