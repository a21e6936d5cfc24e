"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallymeans.llm.arrays import lengths_to_offsets, gather_lists
from tallymeans.llm.texts import rebatch_by_text_size, split_words

# The first code point after the Latin, Greek and Cyrillic letters.
ALPHABET_CODEPOINT_LIMIT = 0x530


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON to ship in task closures, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def _decode_strings(texts: pa.Array) -> Iterator[str]:
    return (
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(False)
    )


def _flatten_with_offsets(
    id_lists: Iterable[list[int]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.asarray(ids), np.asarray(offsets)


class BatchTokenizer:
    """Batch encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer lowercases text and discards whitespace, a word's ids are independent of its
    context. In that case words are deduplicated per batch first, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._pieces(" One,\n\ttwo  THREE. ") == [
            "one",
            ",",
            "two",
            "three",
            ".",
        ]
        letters = filter(str.isalpha, map(chr, range(ALPHABET_CODEPOINT_LIMIT)))
        pre_tokens = {letter: self._pieces(letter) for letter in letters}
        self._spellings = {
            letter: pieces[0]
            for letter, pieces in pre_tokens.items()
            if len(pieces) == 1
        }

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Tokenize ``text`` in chunks, yielding each chunk, its uint32 token ids and offsets."""
        chunks = list(rebatch_by_text_size([batch]))
        if not self._by_word or not chunks:
            for chunk in chunks:
                yield chunk, *_flatten_with_offsets(
                    map(self._ids, _decode_strings(chunk["text"]))
                )
            return
        chunk_words = [split_words(chunk["text"], lower=False) for chunk in chunks]
        vocab = pa.concat_arrays(
            [words.vocabulary for words in chunk_words]
        ).dictionary_encode()
        encoded_words = self._encode_words(vocab.dictionary)
        indices = vocab.indices.to_numpy()
        vocab_offsets = lengths_to_offsets(
            [len(words.vocabulary) for words in chunk_words]
        )
        for chunk, words, start in zip(chunks, chunk_words, vocab_offsets):
            yield chunk, *gather_lists(
                *encoded_words, indices[start:][words.numbers], words.offsets
            )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text. Return ``[text]`` if either stage is missing."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return [text]
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words as flattened token ids and offsets.

        Normalization and pre-tokenization dominate the library's runtime. Alphabetic words with an
        optional trailing period or comma skip both: they are normalized with a translation table
        and passed directly to the model.
        """
        alpha_pattern = f"^[{''.join(self._spellings)}]+[.,]?$"
        stripped = pc.ascii_rtrim(pc.ascii_lower(words), ".,")
        stems = pc.if_else(
            pc.match_substring_regex(words, alpha_pattern), stripped, words
        )
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        suffixes = pc.if_else(
            has_punctuation, pc.if_else(pc.ends_with(words, "."), ".", ","), ""
        )
        parts = pa.concat_arrays([stems, suffixes.cast(stems.type)]).dictionary_encode()

        tokenize = self._tokenizer.model.tokenize
        char_map = str.maketrans(self._spellings)
        alpha_mask = pc.match_substring_regex(parts.dictionary, alpha_pattern).to_numpy(
            False
        )
        encoded_parts = _flatten_with_offsets(
            (
                [token.id for token in tokenize(part.translate(char_map))]
                if is_alpha
                else self._ids(part)
            )
            for part, is_alpha in zip(
                _decode_strings(parts.dictionary), alpha_mask.tolist()
            )
        )
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return gather_lists(
            *encoded_parts, interleaved_indices, 2 * np.arange(len(words) + 1)
        )


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Count the tokens in ``text`` without adding special tokens. Null text counts as zero."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BatchTokenizer(tokenizer_json)
        for texts in batches:
            for _, _, offsets in tokenizer.encode(
                pa.record_batch({"text": texts.fill_null("")})
            ):
                yield pa.array(np.diff(offsets))

    return count(text)
