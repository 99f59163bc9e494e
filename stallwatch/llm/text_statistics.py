"""Language-agnostic text statistics used as input features by both quality operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwatch.llm.frames import with_fields
from stallwatch.llm.words import (
    TokenizedTexts,
    mix64,
    read_integers,
    duplicate_masks,
    batched_text_udf,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that the text has more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
    "n_letter_words": "words with a letter",
    "n_short_words": "words with a letter and at most three characters, mostly function words",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»…。！？")
REPEAT_WORDS = 3

_BLANK, _SMALL, _CAPITAL, _DIGIT, _SYMBOL, _EXCLAMATION, _OTHER = _CLASSES = range(7)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`. All counts are 0 for null or empty text."""
    return with_fields(
        docs,
        batched_text_udf(measure, ", ".join(f"{name} long" for name in STATISTICS))(
            "text"
        ),
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for a batch of texts."""
    words = TokenizedTexts(texts)
    classes = _classify_bytes(words.data)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_CLASSES), np.diff(words.offsets))
        + classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    counts = {
        "n_words": words.counts,
        "word_chars": class_counts[_SMALL:].sum(axis=0),
        "n_symbols": class_counts[_SYMBOL],
        "n_letters": class_counts[_SMALL] + class_counts[_CAPITAL],
        "n_capitals": class_counts[_CAPITAL],
        "n_digits": class_counts[_DIGIT],
        "n_exclamations": class_counts[_EXCLAMATION],
        **_compute_line_counts(texts),
        **_compute_word_counts(words, classes),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], list(STATISTICS)
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    class_by_chars = {
        " \t\n\v\f\r": _BLANK,
        "0123456789": _DIGIT,
        SYMBOLS: _SYMBOL,
        "!！": _EXCLAMATION,
    }
    return next(
        (
            char_class
            for chars, char_class in class_by_chars.items()
            if character in chars
        ),
        _OTHER,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Assign each UTF-8 character's class to its first byte. Continuation bytes are classified as `_BLANK`."""
    classes = np.array(
        [_classify_character(chr(byte)) for byte in range(128)] + [_BLANK] * 128,
        np.uint8,
    ).take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    byte_lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes, inverse_indices = np.unique(
        read_integers(data, lead_offsets, byte_lengths), return_inverse=True
    )
    characters = (
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in codes.tolist()
    )
    classes[lead_offsets] = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )[inverse_indices]
    return classes


def _compute_line_counts(texts: pa.Array) -> dict[str, list[int]]:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_closed_lines": [
            sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines)
            for lines in lines_per_text
        ],
    }


def _compute_word_counts(
    words: TokenizedTexts, classes: np.ndarray
) -> dict[str, np.ndarray]:
    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(words.counts))

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate(
            [np.zeros(1, np.int32), np.cumsum(byte_mask, dtype=np.int32)]
        )
        return prefix_sums[words.ends] - prefix_sums[words.starts]

    has_letter = count_per_word((classes == _SMALL) | (classes == _CAPITAL)) > 0
    hashes = words.hashes()
    row_indices = words.owners.astype(np.uint64)

    window_starts, window_hashes = words.windows(hashes, REPEAT_WORDS)
    repeated_starts = window_starts[
        duplicate_masks(window_hashes + mix64(row_indices[window_starts]))[0]
    ]
    in_repeated_window = np.zeros(len(hashes), bool)
    in_repeated_window[np.add.outer(repeated_starts, np.arange(REPEAT_WORDS))] = True

    distinct_keys, frequencies = np.unique(
        row_indices << 48 | hashes >> 16, return_counts=True
    )
    key_row_indices = (distinct_keys >> 48).astype(np.int64)
    max_frequencies = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequencies, key_row_indices, frequencies)
    return {
        "n_repeat_words": count_per_text(words.owners[in_repeated_window]),
        "n_letter_words": count_per_text(words.owners[has_letter]),
        "n_short_words": count_per_text(
            words.owners[has_letter & (count_per_word(classes != _BLANK) <= 3)]
        ),
        "n_distinct_words": count_per_text(key_row_indices),
        "n_top_word": max_frequencies,
    }
