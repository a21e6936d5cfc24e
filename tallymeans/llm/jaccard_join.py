"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidates are generated from the pigeonhole signatures in :mod:`tallymeans.llm.segments`.

1. Count all segment signatures. A set with enough unique segments can allocate all its probes to
   empty posting lists, so it cannot have a match. This prunes most of a corpus.
2. Build an inverted index of the remaining sets' segments and one-deletion neighborhoods. Each
   set allocates its probes to the shortest posting lists.
3. Partition the probed posting lists into cells together with their texts, and verify candidates
   within each cell on the actual words. Candidate pairs are never materialized as rows.
"""

from collections import defaultdict
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallymeans.errors import require_at_least
from tallymeans.llm.arrays import (
    expand_ranges,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallymeans.llm.components import connected_components, with_component_ids
from tallymeans.llm.fingerprints import (
    FingerprintTotals,
    estimate_num_blocks,
    map_with_totals,
)
from tallymeans.llm.scratch import store_step
from tallymeans.llm.segments import (
    SetPartition,
    SimilarityConfig,
    allocate_probes,
    build_exact_shingle_sets,
    partition_sets,
)
from tallymeans.llm.texts import select_texts
from tallymeans.llm.tiles import TILE_KEYS, JoinSide, assign_tiles
from tallymeans.sources.workspace import keeping_only_result

COUNTED_BLOCK_BYTES = 3 << 20
INDEXED_BLOCK_BYTES = 1 << 20
CELL_BYTES = 256 << 10
TILE_BYTES = 4 << 20
# Per-row overhead added to each text's size, which also bounds the number of texts in a tile.
ROW_BYTES = 256
# Fraction of a tile filled by an oversized cell's pivots, and the minimum expected pivot count.
PIVOT_SHARE, PIVOTS = 1 / 8, 8


class _Signatures(NamedTuple):
    keys: np.ndarray
    values: np.ndarray
    partition: SetPartition


def _count_segment_signatures(
    docs: pa.Table, similarity: SimilarityConfig
) -> _Signatures:
    partition = partition_sets(docs["text"], similarity)
    ones = np.ones((len(partition.signatures), 1), np.int8)
    return _Signatures(partition.signatures, ones, partition)


def _prefilter_candidates(
    docs: pa.Table,
    found: _Signatures,
    totals: FingerprintTotals,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Return each document's shingle count and text, nulling the text if no match is possible."""
    partition = found.partition
    sizes = partition.set_sizes[partition.visitors]
    # An indexed set can also be probed by larger sets, which may differ from it in more shingles.
    units_for_larger = (
        similarity.most_differences(sizes, similarity.partner_sizes(sizes)[1]) + 1
    )
    required_units = np.where(
        partition.at_home, units_for_larger, partition.units_needed
    )
    num_unique = list_sums(totals.values[:, 0] == 1, partition.segment_offsets)
    is_candidate = (
        np.bincount(
            partition.visitors[num_unique < required_units], minlength=docs.num_rows
        )
        > 0
    )
    text = pc.if_else(is_candidate, docs["text"], None)
    return pa.table(
        {"doc_id": docs["doc_id"], "n_shingles": partition.set_sizes, "text": text}
    )


def _count_posting_lists(docs: pa.Table, similarity: SimilarityConfig) -> _Signatures:
    """Emit per-signature counts of indexed segments, indexed one-deletions and all segments."""
    partition = partition_sets(docs["text"], similarity)
    keys = np.concatenate((partition.signatures, partition.one_deletions()))
    is_indexed = np.repeat(partition.at_home, np.diff(partition.segment_offsets))
    counts = np.zeros((len(keys), 3), np.int8)
    counts[: len(is_indexed), 0] = is_indexed
    counts[len(is_indexed) :, 1] = np.repeat(
        is_indexed, np.diff(partition.shingle_offsets)
    )
    counts[: len(is_indexed), 2] = 1
    return _Signatures(keys, counts, partition)


def _build_postings(
    docs: pa.Table, found: _Signatures, totals: FingerprintTotals
) -> pa.Table:
    """Return each document's inverted index entries and its allocated probes."""
    partition = found.partition
    split = [len(found.partition.signatures)]
    segment_keys, deletion_keys = np.split(found.keys, split)
    segment_counts, deletion_counts = np.split(totals.values, split)
    set_idx = lengths_to_parent_indices(np.diff(partition.segment_offsets))
    segment_idx = lengths_to_parent_indices(np.diff(partition.shingle_offsets))
    ids = docs["doc_id"].to_numpy()[partition.visitors[set_idx]]
    is_indexed = partition.at_home[set_idx]

    num_exact = segment_counts[:, 0] - is_indexed
    num_longer = segment_counts[:, 1]
    num_shorter = deletion_counts[:, 0]
    num_one_edit = num_longer + list_sums(num_shorter, partition.shingle_offsets)
    units = allocate_probes(partition, num_exact, num_one_edit)

    def build_entries(
        keys: np.ndarray, doc_ids: np.ndarray, mask: np.ndarray, is_probe: bool
    ) -> pa.Table:
        probe_flags = np.full(mask.sum(), is_probe)
        return pa.table(
            {"key": keys[mask], "doc_id": doc_ids[mask], "probe": probe_flags}
        )

    # Bitwise-inverted keys distinguish one-deletion posting lists from whole-segment ones.
    return pa.concat_tables(
        [
            build_entries(segment_keys, ids, is_indexed, False),
            build_entries(
                ~deletion_keys,
                ids[segment_idx],
                is_indexed[segment_idx] & (deletion_counts[:, 2] > 0),
                False,
            ),
            build_entries(segment_keys, ids, (units >= 1) & (num_exact > 0), True),
            build_entries(~segment_keys, ids, (units == 2) & (num_longer > 0), True),
            build_entries(
                deletion_keys,
                ids[segment_idx],
                (units[segment_idx] == 2) & (num_shorter > 0),
                True,
            ),
        ]
    ).cast(
        pa.schema({"key": pa.int64(), "doc_id": pa.int64(), "probe": pa.bool_()}),
        safe=False,
    )


def _verify_candidates(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Return a tile's similar pairs as edges. Skip already connected pairs unless ``every_link``."""
    shingles, offsets = build_exact_shingle_sets(tile["text"], similarity.width)
    sizes = np.diff(offsets)
    labels = np.arange(tile.num_rows)
    last_row_by_shingle = np.full(shingles.max(initial=0) + 1, -1)
    posting_lists = defaultdict(list)
    for row, keys in enumerate(tile["listed"].to_pylist()):
        for key in keys:
            posting_lists[key].append(row)
    posting_lists = {key: np.array(rows) for key, rows in posting_lists.items()}

    edges = [np.empty((0, 2), np.int64)]
    for row, keys in enumerate(tile["probed"].to_pylist()):
        is_candidate = np.zeros(tile.num_rows, dtype=bool)
        for key in keys & posting_lists.keys():
            is_candidate[posting_lists[key]] = True
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        if not len(candidates):
            continue
        last_row_by_shingle[shingles[offsets[row] : offsets[row + 1]]] = row
        hits = (
            last_row_by_shingle[
                shingles[expand_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlaps = list_sums(hits, lengths_to_offsets(sizes[candidates]))
        candidates = candidates[
            similarity.holds(overlaps, sizes[row], sizes[candidates])
        ]
        if not every_link:
            merged_labels, first_idx = np.unique(labels[candidates], return_index=True)
            candidates, labels[np.isin(labels, merged_labels)] = (
                candidates[first_idx],
                labels[row],
            )
        edges.append(np.column_stack((np.full(len(candidates), row), candidates)))
    id_pairs = np.sort(tile["doc_id"].to_numpy()[np.concatenate(edges)], axis=1)
    return pa.table({"a": id_pairs[:, 0], "b": id_pairs[:, 1]})


class _SimilarityJoin:
    """Materializes the stages of a similarity join, up to partitioning candidates into cells."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        require_at_least(1, shingle_words=shingle_words)
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold!r}"
            )
        self._similarity = SimilarityConfig(
            shingle_words, Fraction(threshold).limit_denominator()
        )
        prefiltered = self._sifted(select_texts(docs))
        self.sizes = prefiltered.drop("text")
        candidates = prefiltered.dropna()
        self._texts = store_step(
            candidates.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        canonical = self._texts.select(digest, col("doc_id").alias("a"))
        exact_matches = canonical.join(
            candidates.select(digest, col("doc_id").alias("b")), "digest"
        )
        self.copies = exact_matches.filter("a != b").select("a", "b")
        self.members = store_step(self._members())

    def _sifted(self, texts: DataFrame) -> DataFrame:
        return store_step(
            map_with_totals(
                texts,
                estimate_num_blocks(texts, octet_length("text"), COUNTED_BLOCK_BYTES),
                partial(_count_segment_signatures, similarity=self._similarity),
                np.add,
                partial(_prefilter_candidates, similarity=self._similarity),
                "doc_id BIGINT, n_shingles BIGINT, text STRING",
            )
        )

    def _members(self) -> DataFrame:
        """Return one row per ``cell`` and document, with the keys it is indexed under or probes."""
        num_blocks = estimate_num_blocks(
            self._texts, octet_length("text"), INDEXED_BLOCK_BYTES
        )
        count_postings = partial(_count_posting_lists, similarity=self._similarity)
        schema = "key BIGINT, doc_id BIGINT, probe BOOLEAN"
        postings = map_with_totals(
            self._texts, num_blocks, count_postings, np.add, _build_postings, schema
        )
        postings = store_step(postings)
        # Partition posting lists by their smallest doc_id to colocate near-duplicates in few cells.
        num_cells = lit(num_blocks * max(1, INDEXED_BLOCK_BYTES // CELL_BYTES))
        key_cells = postings.groupBy("key").agg(
            pmod(xxhash64(F.min("doc_id")), num_cells).alias("cell"),
            bool_or("probe").alias("is_probed"),
        )
        cell_postings = postings.join(store_step(key_cells.filter("is_probed")), "key")
        members = cell_postings.groupBy("cell", "doc_id").agg(
            collect_list(when(~col("probe"), col("key"))).alias("listed"),
            collect_list(when(col("probe"), col("key"))).alias("probed"),
        )
        tile_fraction = (octet_length("text") + ROW_BYTES) / TILE_BYTES
        return members.join(
            self._texts.select("doc_id", tile_fraction.alias("share")), "doc_id"
        )

    def links_within(
        self, members: DataFrame, *tile: str, every_link: bool = False
    ) -> DataFrame:
        """Group ``members`` by the ``tile`` columns and verify the candidates in each group."""
        verify = partial(
            _verify_candidates, similarity=self._similarity, every_link=every_link
        )
        tiles = members.join(self._texts, "doc_id").groupBy(*tile)
        return tiles.applyInArrow(lambda table: verify(table), "a BIGINT, b BIGINT")

    def links_between(
        self, left: DataFrame, right: DataFrame, **options: bool
    ) -> DataFrame:
        """Verify the candidates between two sets of members, tiling cells to handle any size."""
        sides = (JoinSide(df, col("doc_id"), col("share")) for df in (left, right))
        left_tiled, right_tiled = assign_tiles(*sides)
        return self.links_within(
            left_tiled.unionByName(right_tiled), *TILE_KEYS, **options
        )


def _find_duplicate_components(join: _SimilarityJoin) -> DataFrame:
    """Find connected components without comparing all pairs in large near-duplicate groups.

    In a cell that is too large for one task, all members are first compared with a few sampled
    pivots. Only members outside the cell's largest component are then compared with all the others.
    """
    cell_loads = join.members.groupBy("cell").agg(
        F.sum("share").alias("load"), count("*").alias("n")
    )
    oversized_cells = store_step(cell_loads.filter("load > 1"))
    edges = join.links_within(
        join.members.join(oversized_cells, "cell", "anti"), "cell"
    )
    edges = edges.unionByName(join.copies)
    if oversized_cells.isEmpty():
        return connected_components(store_step(edges))

    skewed_members = store_step(join.members.join(oversized_cells, "cell"))
    sample_key = pmod(xxhash64("cell", "doc_id"), lit(1 << 40)) / (1 << 40)
    pivots = skewed_members.filter(
        sample_key < greatest(PIVOT_SHARE / col("load"), PIVOTS / col("n"))
    )
    components = connected_components(
        store_step(edges.unionByName(join.links_between(pivots, skewed_members)))
    )
    labeled = with_component_ids(skewed_members, "doc_id", components)
    component_sizes = labeled.groupBy("cell", "component_id").count()
    largest_id = max_by("component_id", struct("count", "component_id"))
    largest = component_sizes.groupBy("cell").agg(largest_id.alias("component_id"))
    remaining_members = labeled.join(largest, ["cell", "component_id"], "anti").drop(
        "component_id"
    )
    remaining_edges = join.links_between(store_step(remaining_members), skewed_members)
    return connected_components(store_step(remaining_edges).union(components))


@keeping_only_result
def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct shingles of ``shingle_words`` words, or all its words as one shingle if it has fewer.
    Two documents share an edge when their sets' Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component.

    Null text and text without words match nothing. Rows with the same id share a component, and a
    null id gives a null component. Other columns are ignored. Empty input returns no rows.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    return with_component_ids(join.sizes, "doc_id", _find_duplicate_components(join))


@keeping_only_result
def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every :func:`jaccard_groups` edge between distinct texts, as id pairs ``a < b``.

    Rows with identical text are represented by their smallest id, and a row with ``is_copy`` set
    links each other id to it. The output is quadratic in the size of a near-duplicate group, so
    prefer :func:`jaccard_groups` when only the groups are needed.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    edges = join.links_between(join.members, join.members, every_link=True).filter(
        "a != b"
    )
    exact_duplicates = join.copies.withColumn("is_copy", lit(True))
    return (
        edges.withColumn("is_copy", lit(False)).unionByName(exact_duplicates).distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows whose id is null or the smallest in their group.

    Rows with the same id and text are reduced to one. All columns are preserved.
    """
    groups = jaccard_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    canonical_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])
