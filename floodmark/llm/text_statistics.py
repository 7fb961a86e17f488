"""Language-agnostic document statistics for separating prose from low-quality text, computed per batch."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodmark.llm.arrays import HASH_MULTIPLIER, to_byte_buffer, find_runs, split_words

# UTF-8 byte values for each character class. Each matching byte counts as one character.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}

STATISTICS = (
    "log_characters",
    "byte_entropy",
    *CHARACTER_CLASSES,
    "log_word_length",
    "word_length_spread",
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_word_triples",
    "repeated_lines",
)

_SHORT_WORD_BYTES = 3
_VALUE_BITS = 40


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for null or empty text.

    Ratios are square-root transformed so that rare and common classes have similar variance.
    """
    return np.column_stack(
        [
            *_character_statistics(texts),
            *_word_statistics(texts),
            _repeated_line_statistic(texts),
        ]
    )


def _sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.sqrt(numerator / np.maximum(denominator, 1))


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    char_counts = byte_counts.sum(axis=1) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    probabilities = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(probabilities * np.log2(np.where(byte_counts, probabilities, 1))).sum(
        axis=1
    )
    class_ratios = [
        _sqrt_ratio(byte_counts[:, list(class_bytes)].sum(axis=1), char_counts)
        for class_bytes in CHARACTER_CLASSES.values()
    ]
    return [np.log1p(char_counts), entropy, *class_ratios]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words, word_counts = split_words(texts)
    codes = words.indices.to_numpy().astype(np.uint64)
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    lengths = pc.binary_length(words.dictionary).to_numpy().astype(float)[codes]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / np.maximum(word_counts, 1)

    mean_length = mean_per_text(lengths)
    length_stddev = np.sqrt(np.maximum(mean_per_text(lengths**2) - mean_length**2, 0))
    word_repeats, top_word_repeats = _count_repeats(row_indices, codes, len(texts))
    trigram_hashes = (
        (codes[:-2] * HASH_MULTIPLIER + codes[1:-1]) * HASH_MULTIPLIER + codes[2:]
    ) * HASH_MULTIPLIER
    in_same_text = row_indices[:-2] == row_indices[2:]
    trigram_repeats, _ = _count_repeats(
        row_indices[2:][in_same_text],
        trigram_hashes[in_same_text] >> np.uint64(64 - _VALUE_BITS),
        len(texts),
    )
    return [
        np.log1p(mean_length),
        np.log1p(length_stddev),
        np.sqrt(mean_per_text(lengths <= _SHORT_WORD_BYTES)),
        *(
            _sqrt_ratio(repeats, word_counts)
            for repeats in (word_repeats, top_word_repeats, trigram_repeats)
        ),
    ]


def _repeated_line_statistic(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_empty = pc.greater(pc.binary_length(lines.flatten()), 0)
    row_indices = pc.list_parent_indices(lines).filter(is_non_empty).to_numpy()
    codes = lines.flatten().filter(is_non_empty).dictionary_encode().indices.to_numpy()
    return _sqrt_ratio(
        _count_repeats(row_indices, codes, len(texts))[0],
        np.bincount(row_indices, minlength=len(texts)),
    )


def _count_repeats(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each row's repeats (occurrences after the first), in total and for its most frequent value."""
    keys = np.sort((row_indices << _VALUE_BITS) | values.astype(np.int64))
    starts, counts = find_runs(keys)
    repeat_rows = keys[starts[counts > 1]] >> _VALUE_BITS
    repeats = counts[counts > 1] - 1
    max_repeats = np.zeros(num_rows, np.int64)
    np.maximum.at(max_repeats, repeat_rows, repeats)
    return np.bincount(repeat_rows, repeats, num_rows), max_repeats
