"""Byte-level BPE as Spark expressions that apply ranked merges to distinct words.

Merging and decoding use higher-order functions over literals. Python only pre-tokenizes texts into
words and reassembles their token ids in order. Common words are encoded once and cached, and the
rest are encoded once per block of texts, so no text is ever shuffled.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    desc,
    from_json,
    length,
    lit,
    pmod,
    transform,
    when,
)

from tallymeans.errors import ModelError
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    gather_lists,
    to_binary,
    to_lists,
)
from tallymeans.llm.merges import ID_LIMIT, encode_words
from tallymeans.llm.sampling import downsample
from tallymeans.llm.texts import TokenizedTexts, rebatch_by_text_size, select_texts

# The pre-tokenization pattern published with GPT-2's vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_FIRST_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

TEXTS_FOR_COMMON_WORDS = 50_000
COMMON_WORDS = 500_000
LONGEST_COMMON_WORD = 32
MOST_COMMON_TASKS = 64
BLOCK_BYTES = 6 << 20
ASSEMBLED_WORDS = 250_000


def read_vocabulary(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, ordered by rank, which is also the token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    single_bytes = {token for token in tokens.values() if len(token) == 1}
    if sorted(tokens) != list(range(len(tokens))) or len(single_bytes) < 256:
        raise ModelError(
            f"{path} must hold every single byte, and ranks from 0 without gaps"
        )
    if len(tokens) > ID_LIMIT:
        raise ModelError(f"{path} holds more than {ID_LIMIT:,} tokens")
    return [tokens[rank] for rank in range(len(tokens))]


def _split_phrases(texts: pa.Array) -> TokenizedTexts:
    """Split texts at positions guaranteed to start a ``SPLIT_PATTERN`` match.

    These are a space before a non-whitespace character, and a period or comma after a-z.
    """
    data, offsets = from_binary(texts)
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[offsets] = True
    spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_split[1:-1])
    is_split[spaces[~np.isin(data[spaces + 1], list(WHITE_SPACE_FIRST_BYTES))]] = True
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]] = (
        True
    )
    splits = np.flatnonzero(is_split)
    encoded = to_binary(data, splits).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(splits, offsets)
    )


def _find_regex_matches(
    texts: pa.Array, pattern: str, is_full_match: np.ndarray
) -> TokenizedTexts:
    """Find all matches in binary texts, skipping the regex for texts known to be one full match."""
    findall = regex.compile(pattern).findall
    remaining = texts.filter(~is_full_match).to_pylist()
    matches = [
        findall(text.decode(errors="replace"), concurrent=False) for text in remaining
    ]
    lengths = np.ones(len(texts), np.int64)
    lengths[~is_full_match] = list(map(len, matches))
    chunks = [
        texts.filter(is_full_match),
        pa.array(matches, pa.list_(pa.binary())).flatten(),
    ]
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    indices = np.empty(len(encoded), np.int32)
    indices[np.argsort(np.repeat(~is_full_match, lengths), stable=True)] = (
        encoded.indices
    )
    return TokenizedTexts(encoded.dictionary, indices, lengths_to_offsets(lengths))


def find_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Pre-tokenize texts into matches of ``pattern``, returned as bytes."""
    if pattern != SPLIT_PATTERN:
        return _find_regex_matches(
            texts.cast(pa.binary()), pattern, np.zeros(len(texts), dtype=bool)
        )
    phrases, *text_phrases = _split_phrases(texts)
    only_letters = pc.match_substring_regex(phrases.view(pa.string()), r"^ ?\p{L}+$")
    words, *phrase_words = _find_regex_matches(
        phrases, pattern, only_letters.to_numpy(zero_copy_only=False)
    )
    return TokenizedTexts(words, *gather_lists(*phrase_words, *text_phrases))


def _count_words(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
        words = find_words(batch["text"], pattern)
        yield pa.record_batch(
            {"word": words.vocabulary, "n": np.bincount(words.numbers)}
        )


def _build_word_cache(
    texts: DataFrame, vocabulary: Sequence[bytes], pattern: str
) -> pa.Table:
    """Build a ``word, ids`` cache of single-token words and a bounded number of frequent words.

    The choice of frequent words only affects performance.
    """
    sample = downsample(texts, "doc_id", TEXTS_FOR_COMMON_WORDS, DEFAULT_SEED)
    counts = sample.mapInArrow(
        partial(_count_words, pattern=pattern), "word BINARY, n BIGINT"
    )
    counts = (
        counts.filter(length("word") <= LONGEST_COMMON_WORD).groupBy("word").sum("n")
    )
    top_words = counts.orderBy(desc("sum(n)"), "word").limit(COMMON_WORDS)
    num_tasks = min(
        MOST_COMMON_TASKS, texts.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = top_words.withColumn("task", pmod(F.hash("word"), lit(num_tasks)))
    grouped = bucketed.repartitionById(num_tasks, "task").groupBy("task")
    grouped = grouped.agg(collect_list("word").alias("word"))
    encoded = grouped.select(
        "word", encode_words(col("word"), vocabulary).alias("ids")
    ).toArrow()
    frequent = pa.table(
        list(map(pc.list_flatten, encoded.columns)), encoded.column_names
    )

    tokens = [
        {"word": token, "ids": [rank]}
        for rank, token in enumerate(vocabulary)
        if token.decode(errors="ignore").encode() == token
    ]
    tokens = pa.Table.from_pylist(tokens, frequent.schema)
    return pa.concat_tables(
        [tokens, frequent.filter(~pc.field("word").isin(tokens["word"]))]
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, known: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts. ``numbers`` indexes ``known`` followed by ``words``."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        words = find_words(block["text"], pattern)
        indices = pc.index_in(words.vocabulary, known).fill_null(-1).to_numpy()
        uncached = indices < 0
        indices = np.where(
            uncached, len(known) + uncached.cumsum() - 1, indices
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(block["doc_id"]),
                "lengths": _to_single_list_array(np.diff(words.offsets)),
                "numbers": [indices[words.numbers].tobytes()],
                "words": _to_single_list_array(words.vocabulary.filter(uncached)),
            }
        )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], known: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, lengths, indices, uncached in zip(*batch.columns):
            lengths = lengths.values.to_numpy()
            indices = np.frombuffer(indices.as_buffer(), np.int32)
            offsets = lengths_to_offsets(lengths)
            lookup = from_lists(
                pa.chunked_array([*known.chunks, uncached.values.cast(known.type)])
            )
            for rows in slice_by_weight(lengths, ASSEMBLED_WORDS):
                words = indices[offsets[rows.start] : offsets[rows.stop]]
                ids = to_lists(
                    *gather_lists(*lookup, words, lengths_to_offsets(lengths[rows]))
                )
                yield pa.record_batch({"doc_id": doc_ids.values[rows], "ids": ids})


def encode_texts(
    docs: DataFrame, vocabulary: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode the full text of each row, returning ``doc_id`` and token ``ids`` matching tiktoken.

    Each match of ``pattern`` is encoded independently, with no special tokens. Null and empty texts
    produce no tokens, and invalid UTF-8 is encoded as U+FFFD. Rows with a null or duplicate
    ``doc_id`` are encoded normally. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    word_cache = _build_word_cache(texts, vocabulary, pattern)
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, pattern=pattern, known=word_cache["word"]),
        "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, numbers BINARY, words ARRAY<BINARY>",
    )
    encoded = blocks.withColumn("words", encode_words(col("words"), vocabulary))
    assemble = partial(_assemble_token_ids, known=word_cache["ids"])
    return encoded.mapInArrow(assemble, "doc_id BIGINT, ids ARRAY<INT>")


def decode_ids(ids: Column, vocabulary: Sequence[bytes]) -> Column:
    """Decode token ids to bytes. Return null if the array is null or has a null or unknown id."""
    vocab_json = json.dumps([base64.b64encode(token).decode() for token in vocabulary])
    # array_join only accepts strings. Casting between binary and string preserves arbitrary bytes.
    tokens = from_json(lit(vocab_json), "array<binary>").cast("array<string>")
    decoded = array_join(transform(ids, lambda token_id: tokens[token_id]), "").cast(
        "binary"
    )
    in_range = (array_min(ids) >= 0) & (array_max(ids) < len(vocabulary))
    return when((array_size(ids) == 0) | (in_range & ~array_contains(ids, -1)), decoded)
