"""Whole-word matching of vocabulary terms in a single pass over the text."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, map_lookup, texts
from offerlake.functions.text import (
    NOT_WORD_CHARACTER,
    WORD_CHARACTER,
    normalize_for_search,
)


def find_terms(text: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return the distinct terms found in ``text``, using the vocabulary's order and spelling.

    Matching is case-insensitive. A term can't be adjacent to a letter, digit or underscore, so SQL matches 'T-SQL'
    but not 'PostgreSQL', and C++ matches 'c++ dev'. Matches may overlap. Null text returns an empty array.
    """
    canonical_terms: dict[str, str] = {}
    for term in filter(None, vocabulary):
        canonical_terms.setdefault(term.lower(), term)
    if not canonical_terms:
        return texts([])
    padded = F.concat(F.lit(" "), normalize_for_search(text))
    matches = F.concat(
        *[
            F.regexp_extract_all(padded, F.lit(_build_terms_pattern(group)), 1)
            for group in _split_prefix_conflicts(sorted(canonical_terms))
        ]
    )
    return F.transform(
        F.array_intersect(texts(canonical_terms), matches),
        lambda term: map_lookup(term, canonical_terms),
    )


def _build_terms_pattern(terms: list[str]) -> str:
    """Build a regex that consumes the preceding character and captures the term in a lookahead, allowing overlaps."""
    first_chars = "".join(sorted({re.escape(term[0]) for term in terms}))
    return f"{NOT_WORD_CHARACTER}(?=[{first_chars}])(?=({_build_trie_pattern(terms)})(?!{WORD_CHARACTER}))"


def _split_prefix_conflicts(terms: list[str]) -> list[list[str]]:
    """Split terms that can match at the same position, such as 'google' and 'google cloud', into separate groups.

    A regex captures only one term per position, so each group needs its own. Most vocabularies need only one group.
    """
    term_set = set(terms)

    def count_prefixes(term: str) -> int:
        return sum(
            term[: separator.start()] in term_set
            for separator in re.finditer(r"\W", term)
        )

    return [
        list(group)
        for _, group in groupby(sorted(terms, key=count_prefixes), key=count_prefixes)
    ]


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a trie regex from sorted ``terms``. Shared prefixes keep matching cost nearly flat as terms are added."""
    if len(terms) == 1:
        return re.escape(terms[0])
    branches = [
        re.escape(first_char) + _build_trie_pattern([term[1:] for term in group])
        for first_char, group in groupby(terms, key=lambda term: term[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
