"""Surface-level text features that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa

from tallymeans.llm.arrays import (
    from_binary,
    list_sums,
    lengths_to_parent_indices,
    runs,
)
from tallymeans.llm.texts import split_words

# Byte classes whose ratios are features. All other bytes count as lowercase or non-ASCII letters.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n\r",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]{}<>-",
    "symbols": "#$%&*+/=@\\^_`|~",
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_without_letters",
    "doubled_words",
    "repeated_word_pairs",
    "commonest_word",
    "brevity",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, with columns in ``FEATURE_NAMES`` order.

    Each feature is the square root of a ratio between 0 and 1.
    """
    num_texts = len(texts)
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.int32)
    for class_id, chars in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = from_binary(texts)
    bin_ids = (
        np.repeat(np.arange(num_texts) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    byte_counts = np.bincount(bin_ids, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, :-1]

    words = split_words(texts)
    word_bytes, word_offsets = from_binary(words.vocabulary)
    letter_counts = list_sums(
        byte_to_class[word_bytes] == num_classes - 1, word_offsets
    )[words.numbers]
    words_per_text = np.diff(words.offsets)
    vocab_size = len(words.vocabulary) + 1
    text_ids = lengths_to_parent_indices(words_per_text)
    word_keys = text_ids * vocab_size + words.numbers

    bigrams = np.sort(
        (word_keys[:-1] * vocab_size + words.numbers[1:])[text_ids[:-1] == text_ids[1:]]
    )
    starts, lengths = runs(np.sort(word_keys))
    max_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_word_repeats, text_ids[starts], lengths - 1)
    word_counts = (
        list_sums((letter_counts > 0) & (letter_counts <= 3), words.offsets),
        list_sums(letter_counts > 15, words.offsets),
        list_sums(letter_counts == 0, words.offsets),
        np.bincount(text_ids[1:][word_keys[1:] == word_keys[:-1]], minlength=num_texts),
        np.bincount(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2,
            minlength=num_texts,
        ),
        max_word_repeats,
        np.ones(num_texts),
    )
    byte_ratios = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    word_ratios = np.column_stack(word_counts) / np.maximum(words_per_text, 1)[:, None]
    return np.sqrt(np.hstack((byte_ratios, word_ratios)))
