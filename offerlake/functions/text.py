"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``initcap`` only recognize the ASCII space."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import (
    ColumnOrName,
    any_of,
    as_column,
    null_if,
    or_else,
)

# All characters with the Unicode White_Space property, followed by the equivalent regex class.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NOT_WORD_CHARACTER = r"[^\p{L}\p{N}_]"


def with_unicode_whitespace(pattern: str) -> str:
    r"""Make ``\s`` in ``pattern`` match all Unicode whitespace while ``\d`` still matches only 0-9."""
    return re.sub(
        r"\\.", lambda escape: SPACE if escape[0] == r"\s" else escape[0], pattern
    )


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return null_if(trim(text), "")


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Trim and lowercase ``text`` for comparing names and terms."""
    return F.lower(trim(text))


def normalize_for_search(text: ColumnOrName) -> Column:
    """Lowercase ``text`` for searching, replacing null with an empty string."""
    return F.lower(or_else(text, ""))


def extract_index_terms(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}{{2,}}"), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is null, empty or only whitespace. The result is never null."""
    text = as_column(text)
    starts_with_visible_ascii = (text >= "!") & (text < "\x7f")
    return ~(starts_with_visible_ascii | text.rlike(NOT_SPACE)).eqNullSafe(True)


def is_shorter(text: ColumnOrName, length: int) -> Column:
    """Return whether ``text`` has fewer than ``length`` characters. A byte-length check short-circuits long strings."""
    return (F.octet_length(text) < 4 * length) & (F.length(text) < length)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters: 'saint-éloi' becomes 'Saint-Éloi'.

    ``initcap`` only capitalizes after a space, so a temporary space is inserted before each sequence.
    """
    return F.regexp_replace(
        F.initcap(F.regexp_replace(text, r"\p{L}+", " $0")), r" (?=\p{L})", ""
    )


def strip_html(text: ColumnOrName) -> Column:
    """Remove HTML tags and collapse whitespace, returning null if the result is empty. Entities are not decoded."""
    # Match and preserve an unclosed tag in one step to avoid rescanning from every later opening bracket.
    return null_if(
        collapse_whitespace(F.regexp_replace(text, r"<[^>]++>|(<[^>]*+\z)", "$1")), ""
    )


def contains_any(lowercase_text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return whether already lowercased text contains any of ``keywords`` as a substring."""
    lowercase_text = as_column(lowercase_text)
    return any_of(lowercase_text.contains(keyword.lower()) for keyword in keywords)


def join_with_spaces(*parts: ColumnOrName) -> Column:
    """Join ``parts`` with single spaces, treating nulls as empty strings."""
    return F.concat_ws(" ", *[or_else(part, "") for part in parts])


def words(text: ColumnOrName) -> Column:
    """Split ``text`` into words on whitespace. Null returns an empty array."""
    return F.regexp_extract_all(or_else(text, ""), F.lit(f"{NOT_SPACE}+"), 0)


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty entries. Null returns an empty array."""
    return F.array_remove(F.split(trim(or_else(text, "")), f"{SPACE}*,{SPACE}*"), "")


def join_list(entries: ColumnOrName) -> Column:
    """Join an array into a comma-separated string, skipping nulls."""
    return F.array_join(entries, ", ")
