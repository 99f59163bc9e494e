"""Column expressions for cleaning, tokenizing and searching free text."""

from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    substr,
    substring_index,
    trim,
    unhex,
    when,
)

from stallwatch.functions import ColumnOrName, as_column
from stallwatch.settings import Search

# Placeholder that the crawler writes for a review without text.
MISSING_TEXT = "None"

# Wrapper format of machine-translated reviews: the header prefix, the header length,
# the marker that precedes the original text, and the pattern of a complete header.
TRANSLATION_START = "(Tran"
TRANSLATION_HEADER_LENGTH = 23
ORIGINAL_MARKER = "\n\n(Original)"
TRANSLATION_HEADER_PATTERN = r"\A\(Translated by [^()]*\) \z"

# Two or more Unicode letters, numbers or underscores. Java's \w would match ASCII only.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DOLLAR_AMOUNT_PATTERN = r"\$([0-9]+(?:\.[0-9]{1,2})?)"


def has_text(text: ColumnOrName) -> Column:
    """Return a filter condition that rejects nulls and the missing-text placeholder but accepts empty strings."""
    return as_column(text) != MISSING_TEXT


def tokens(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def matches_search(text: ColumnOrName, search: Search) -> Column:
    """Return whether the text contains a phrase from every group as a substring, ignoring case. Never null."""
    lowered = lower(text)
    matches = (
        reduce(or_, (lowered.contains(phrase.lower()) for phrase in group), lit(False))
        for group in search
    )
    return reduce(and_, matches, isnotnull(text))


def count_phrases(text: ColumnOrName, search: Search) -> Column:
    """Count the distinct search phrases found in the text, ignoring case."""
    lowered = lower(text)
    phrases = sorted({phrase.lower() for group in search for phrase in group})
    return reduce(
        add, (lowered.contains(phrase).cast("int") for phrase in phrases), lit(0)
    )


def contains_phrase(text: ColumnOrName, phrase: str) -> Column:
    """Return whether the whole phrase is a substring of the text, ignoring case. Never null."""
    return matches_search(text, [[phrase]])


def contains_all_words(text: ColumnOrName, phrase: str) -> Column:
    """Return whether every word of the phrase is a substring of the text, ignoring order and case. Never null."""
    return matches_search(text, [[word] for word in phrase.split()])


def strip_translation(text: ColumnOrName, keep_tail: bool = False) -> Column:
    """Extract the translated part of a machine-translated review, leaving other text unchanged.

    For compatibility with the published tables, a translation that is not followed by its original
    loses its last character. Set `keep_tail` to preserve that character.
    """
    text = as_column(text)
    body = substr(text, lit(TRANSLATION_HEADER_LENGTH + 1))
    fallback = body if keep_tail else left(body, length(body) - 1)
    translation = when(
        body.contains(ORIGINAL_MARKER), substring_index(body, ORIGINAL_MARKER, 1)
    )
    return when(
        text.startswith(TRANSLATION_START), translation.otherwise(fallback)
    ).otherwise(text)


def translation_wrapper(text: ColumnOrName) -> Column:
    """Classify the translation wrapper of an input to `strip_translation`.

    Returns 'untouched' if the translation prefix is absent, and 'no_translation' if the prefix is present
    but the header is invalid. A valid translation is 'with_original' or 'without_original'.
    """
    text = as_column(text)
    header = left(text, lit(TRANSLATION_HEADER_LENGTH))
    body = substr(text, lit(TRANSLATION_HEADER_LENGTH + 1))
    return (
        when(~text.startswith(TRANSLATION_START), "untouched")
        .when(~header.rlike(TRANSLATION_HEADER_PATTERN), "no_translation")
        .when(body.contains(ORIGINAL_MARKER), "with_original")
        .when(text.isNotNull(), "without_original")
    )


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove space characters, preserving other whitespace."""
    return replace(text, lit(" "))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase and trim a title or label for comparison, returning null if the result is empty."""
    return nullif(trim(lower(text)), lit(""))


def concat_texts(*texts: ColumnOrName) -> Column:
    """Concatenate the texts with single spaces, treating nulls as empty strings."""
    return concat_ws(" ", *(coalesce(text, lit("")) for text in texts))


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash, so texts can be compared without shuffling their contents."""
    return unhex(sha2(text, 256))


def digits_as_integer(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded with spaces, as a bigint. Other input returns null."""
    return regexp_extract(text, r"\A *([0-9]{1,18}) *\z", 1).try_cast("bigint")


def dollar_amounts(text: ColumnOrName) -> Column:
    """Extract every amount that directly follows a dollar sign, with up to two decimal places."""
    return regexp_extract_all(text, lit(DOLLAR_AMOUNT_PATTERN), 1).cast("array<double>")
