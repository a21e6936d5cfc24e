"""Center initialization, deterministic for a given seed regardless of row order or partitioning."""

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallymeans.errors import BadInputError, TooFewPointsError, require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED, random_below, row_hash
from tallymeans.kmeans.blocks import Block, PointBlocks
from tallymeans.kmeans.scans import scan_totals
from tallymeans.numerics.kernels import (
    pairwise_squared_distances,
    split_totals,
    squared_norms,
)
from tallymeans.numerics.reclustering import DEFAULT_ROUNDS, recluster
from tallymeans.operators.ranking import collect_top_n
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import scratch_scope

# Expected number of candidates collected per k-means++ pass, independent of dataset size.
SHORTLIST_SIZE = 2048
FIRST_SHORTLIST_SIZE = 16


class SeedingConfig(NamedTuple):
    """Reclustering budget for each initialization, independent of ``k``.

    Uses the best of ``attempts`` fits to a summary of the points, each limited to ``rounds``.
    """

    attempts: int = 12
    rounds: int = DEFAULT_ROUNDS


def init_random_partition(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly random ``cluster_no`` to every point, without a shuffle."""
    require_at_least(1, k=k)
    return points.withColumn("cluster_no", random_below(k, seed, "id").cast("int"))


def init_random_sample(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``k`` points uniformly without replacement, as ``cluster_no, id, center``.

    Selects the points with the lowest hashes, so each task emits at most ``k`` rows.
    """
    require_at_least(1, k=k)
    hashed_df = points.select("id", "features", row_hash(seed, "id").alias("draw"))
    samples = collect_top_n(hashed_df, ["draw", "id"], k)
    if len(samples) < k:
        raise TooFewPointsError(f"cannot draw {k} centers from {len(samples)} points")
    rows = [
        (cluster_no, point.id, point.features)
        for cluster_no, point in enumerate(samples)
    ]
    return create_local_df(
        points.sparkSession, "cluster_no INT, id BIGINT, center ARRAY<DOUBLE>", rows
    )


def _hash_to_exponential(ids: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hash each id to a standard exponential variate using the SplitMix64 bit mixer."""
    bits = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return -np.log((((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52)


def _sample_next_centers(
    blocks: PointBlocks, centers: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and vector of the next k-means++ centers, or nothing if all weights are zero.

    Each point gets an exponential arrival time with a rate proportional to its weight, the squared
    distance to its nearest center. The earliest arrival is a k-means++ sample. Weights only
    decrease as centers are added, so the points arriving before a cutoff at the current rates
    include all that could do so at later rates. Only those are collected. Rejection sampling keeps
    every sample exact: an arrival is accepted with probability equal to the point's current weight
    divided by its weight when the arrival was scheduled.
    """
    is_first = not len(centers)
    blocks, search = (blocks, None) if is_first else blocks.prepare_search(centers)

    def compute_weights(coords: np.ndarray) -> np.ndarray:
        return np.ones(coords.shape[1]) if is_first else search(coords)[1]

    total_weight = float(blocks.total(lambda coords: compute_weights(coords).sum()))
    if not np.isfinite(total_weight):
        raise BadInputError(
            "points lie so far apart that their squared distances overflow"
        )
    if total_weight == 0:
        return
    cutoff = FIRST_SHORTLIST_SIZE if is_first else SHORTLIST_SIZE
    salt = rng.integers(2**64, dtype=np.uint64)

    def compute_arrival_times(block: Block) -> np.ndarray:
        with np.errstate(divide="ignore", over="ignore"):
            return _hash_to_exponential(block.ids, salt) / (
                compute_weights(block.coords) / total_weight
            )

    # Duplicate ids get the same random variate, so there may be far fewer candidates than expected.
    while not (
        candidates := blocks.fetch(lambda block: compute_arrival_times(block) < cutoff)
    ).ids.size:
        cutoff *= 64
    arrival_heap = sorted(
        zip(
            compute_arrival_times(candidates),
            itertools.count(),
            compute_weights(candidates.coords),
        )
    )
    while arrival_heap and arrival_heap[0][0] < cutoff:
        arrival_time, i, old_weight = heapq.heappop(arrival_heap)
        point = candidates.coords[: blocks.dimensions, i]
        if is_first:
            yield candidates.ids[i], point
            return
        weight = ((centers - point) ** 2).sum(axis=1).min()
        if rng.random() * old_weight < weight:
            centers = np.vstack([centers, point])
            yield candidates.ids[i], point
        elif weight > 0:
            heapq.heappush(
                arrival_heap,
                (arrival_time + rng.exponential() * total_weight / weight, i, weight),
            )


@scratch_scope()
def draw_spread_out(blocks: PointBlocks, k: int, seed: int = DEFAULT_SEED) -> Block:
    """Sample ``k`` points with k-means++ (Arthur and Vassilvitskii, 2007).

    The first point is sampled uniformly, and each later one with probability proportional to its
    squared distance to the nearest earlier sample. Each pair of passes yields many samples.
    Returns all distinct points if there are fewer than ``k``.
    """
    rng = np.random.default_rng(seed % 2**64)
    ids = []
    centers = np.empty((0, blocks.dimensions))
    while samples := list(
        itertools.islice(_sample_next_centers(blocks, centers, rng), k - len(ids))
    ):
        ids += [point_id for point_id, _ in samples]
        centers = np.vstack([centers, *(point for _, point in samples)])
    return Block(None, np.array(ids, dtype=np.int64), centers.T)


def init_kmeans_pp(
    points: DataFrame, k: int, dimensions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``k`` centers with k-means++, as ``cluster_no, id, center, gap, cost``.

    ``gap`` is the squared distance to the nearest earlier center. ``cost`` is the total inertia
    after adding the center, which shows the marginal benefit of each additional one.
    """
    require_at_least(1, k=k)
    with PointBlocks.pack(points, dimensions) as blocks:
        _, ids, center_coords = draw_spread_out(blocks, k, seed)
        if len(ids) < k:
            raise TooFewPointsError(
                f"cannot draw {k} centers from {len(ids)} distinct points"
            )

        def compute_prefix_costs(coords: np.ndarray) -> np.ndarray:
            sq_distances = (
                squared_norms(coords - center[:, None]) for center in center_coords.T
            )
            return np.array(
                [
                    running_min.sum()
                    for running_min in itertools.accumulate(sq_distances, np.minimum)
                ]
            )

        costs = blocks.total(compute_prefix_costs, (k,))
    gaps = [
        (
            pairwise_squared_distances(center_coords[:, [j]], center_coords.T[:j]).min()
            if j
            else None
        )
        for j in range(k)
    ]
    schema = "cluster_no INT, id BIGINT, center ARRAY<DOUBLE>, gap DOUBLE, cost DOUBLE"
    return create_local_df(
        points.sparkSession,
        schema,
        list(zip(range(k), ids, center_coords.T, gaps, costs)),
    )


def spread_out_starts(
    blocks: PointBlocks,
    k: int,
    count: int = 1,
    seed: int = DEFAULT_SEED,
    seeding_config: SeedingConfig = SeedingConfig(),
) -> list[np.ndarray]:
    """Generate ``count`` sets of ``k`` initial centers, capped at the number of distinct points.

    Oversamples candidates with k-means++, then summarizes each by the mean and count of its points
    in one pass. Each set is an independent random reclustering of that small summary
    (Ailon, Jaiswal and Monteleoni, 2009), so additional sets need no extra passes.
    """
    require_at_least(1, k=k, count=count, **seeding_config._asdict())
    candidates = draw_spread_out(blocks, 4 * k + 48, seed).coords.T
    if not len(candidates):
        raise TooFewPointsError("cannot draw centers from no points")
    sums, sizes, _ = split_totals(scan_totals(blocks, {0: candidates})[0])
    means = sums / sizes[:, None]
    rngs = np.random.default_rng(seed % 2**64).spawn(count)
    return [recluster(means, sizes, k, rng, *seeding_config) for rng in rngs]
