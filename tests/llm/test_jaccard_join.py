"""Tests for the Jaccard similarity join and connected components against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymeans.llm import jaccard_join
from tallymeans.llm.components import connected_components
from tallymeans.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from tallymeans.llm.queries import similar_documents
from tallymeans.llm.segments import SimilarityConfig, allocate_probes, partition_sets
from tallymeans.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    generate_random_text,
    find_connected_components,
    read_table_rows,
    tokenize,
)


def shingles(text: str | None, width: int) -> set:
    words = tokenize(text)
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def groups(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    component_ids = find_connected_components(
        [row[0] for row in rows], brute_force_similar_pairs(rows, width, threshold_pct)
    )
    return sort_rows(
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    )


def make_near_threshold_texts() -> list[str]:
    """Generate texts of varying length with edited copies, about half above the threshold."""
    texts = []
    for size in (*range(1, 60), *range(60, 700, 16)):
        text = generate_random_text(size, seed=size)
        texts += [
            text,
            *(apply_random_edits(text, 1 + size * i // 60, i) for i in range(1, 4)),
        ]
        texts.append(f"{text} {generate_random_text(1 + size // 6, seed=-size)}")
    return texts


def test_query_matches_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    assert sort_rows(similar_documents(spark, small_tables)) == groups(rows, 4, 85)


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 50)])
def test_pairs_near_threshold_match_brute_force(spark, width, percent):
    rows = list(enumerate(dict.fromkeys(make_near_threshold_texts())))
    pairs_df = jaccard_links(
        documents(spark, [*rows, (9999, rows[99][1])]), width, percent / 100
    )
    expected = [
        (*pair, False) for pair in brute_force_similar_pairs(rows, width, percent)
    ]
    assert sort_rows(pairs_df) == sort_rows([*expected, (99, 9999, True)])


def test_handles_edge_cases_and_near_duplicate_groups_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_BYTES", 20_000)
    original = generate_random_text(120, seed=1)
    texts = [apply_random_edits(original, seed % 6, seed) for seed in range(400)]
    # The sliding windows form a chain in which only adjacent windows are similar.
    words = generate_random_text(400, seed=2).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate([*texts, "ONE", "one two THREE", "", None]),
        *make_edge_case_documents(),
    ]
    assert sort_rows(jaccard_groups(documents(spark, rows), 4, 0.85)) == groups(
        rows, 4, 85
    )


def test_allocates_probes_to_cheapest_posting_lists():
    texts = pa.chunked_array([[generate_random_text(27, seed=1)]])
    partition = partition_sets(texts, SimilarityConfig(4, Fraction(17, 20)))
    assert (partition.units_needed.tolist(), len(partition.signatures)) == ([4], 7)
    first_costs, second_costs = np.array(
        [[900, 0, 2, 900, 1, 900, 900], [0, 1, 50, 0, 50, 0, 0]]
    )
    assert allocate_probes(partition, first_costs, second_costs).tolist() == [
        0,
        2,
        1,
        0,
        1,
        0,
        0,
    ]


def test_dedup_keeps_first_row_per_group_with_all_columns(spark):
    text = generate_random_text(200, seed=1)
    expected = [
        (1, text),
        (4, generate_random_text(200, seed=2)),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = documents(
        spark, [*expected, expected[0], (2, text.upper()), (3, f"{text} more")]
    )
    assert sort_rows(drop_near_duplicates(docs_df)) == sort_rows(
        documents(spark, expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    result_df = connected_components(
        create_local_df(spark, "a BIGINT, b BIGINT", edges)
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sort_rows(result_df) == sort_rows(
        item for item in expected.items() if item[0] != item[1]
    )
