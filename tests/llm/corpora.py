"""Test data builders and helpers. All texts and vectors are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymeans.sources.tables import create_local_df, table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "cell",
        "start",
        "bytes",
        "spans",
        "doc",
        "text_key",
        "owner",
        "key",
        "count",
    ),
    *(
        "score",
        "word",
        "n",
        "ids",
        "rank",
        "tag",
        "node",
        "code",
        "host",
        "token",
        "component_id",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "One  TWO\tthree",
    "İSTANBUL ΣΟΦΟΣ straße e\u0301 é\u00a0x\u2003y \x1c\x85 日本語 🙂🙂",
    "it's we'll 'd 1234 3.14, a.b,c. <|endoftext|> \x00\x01 end  \r\n\r\n  ",
)


def generate_random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a text of random lowercase words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        str(n).translate(str.maketrans(string.digits, "etaoinshrd")) for n in word_ids
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Randomly replace, insert or delete words in a text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def tokenize(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition and add columns that expose name collisions with operators' internal columns."""
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows."""
    return with_conflicting_columns(
        create_local_df(spark, "doc_id BIGINT, text STRING", rows)
    )


def make_edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Build rows with edge-case and long texts, duplicate rows and ids, and extreme or null ids."""
    duplicate_row = (first_id - 1, generate_random_text(40, seed=901))
    return [
        *enumerate(
            (*EDGE_CASE_TEXTS, generate_random_text(60_000, seed=900)), first_id
        ),
        *(
            duplicate_row,
            duplicate_row,
            (duplicate_row[0], generate_random_text(40, seed=902)),
            (None, duplicate_row[1]),
        ),
        *(
            (-(2**63), generate_random_text(30, seed=903)),
            (2**63 - 1, generate_random_text(30, seed=903)),
        ),
    ]


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(vec_id, embedding)`` rows."""
    return with_conflicting_columns(
        create_local_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", rows)
    )


def make_invalid_vectors(dimensions: int) -> list[tuple]:
    """Build two rows per kind of invalid vector that operators skip. Ids are multiples of 20."""
    ones = [1.0] * (dimensions - 1)
    non_finite = [[*ones, value] for value in (None, np.nan, np.inf, -np.inf)]
    vectors = [None, [], [0.0] * dimensions, ones, *non_finite] * 2
    return [(100_000 + 20 * i, vector) for i, vector in enumerate(vectors)]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
