"""Batches of texts inside a task, and their words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallymeans.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    to_single_chunk,
    slice_by_weight,
)

BATCH_BYTES = 2 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of documents, with null text as empty, and no other column."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, which bounds the arrays that are made from it."""
    for batch in batches:
        for rows in slice_by_weight(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[rows]


class TokenizedTexts(NamedTuple):
    """Text ``i`` has the words ``vocabulary[numbers[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, *, lower: bool = True
) -> TokenizedTexts:
    """Split at spaces and at the characters from tab to CR, with A to Z in ``lower`` case."""
    texts = to_single_chunk(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    filled = pc.binary_length(words).to_numpy() > 0
    if not filled.all():
        words = words.filter(filled)
        offsets = lengths_to_offsets(list_sums(filled, offsets))
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
