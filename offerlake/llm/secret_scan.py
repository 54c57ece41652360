"""Finding and redacting credentials, in native expressions only and without a shuffle.

Three patterns catch the known shapes. Other secrets give themselves away by their randomness: a window
slides over each long run of token characters, and its Shannon entropy is kept up to date from the one
character that enters and the one that leaves. Each character class has its own threshold, and an
allow-list suppresses what is random but harmless.
"""

import math
import operator
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import any_of, typed_literal, let, texts


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` looks random if some ``window`` characters of it have ``bits`` of entropy each."""

    alphabet: str
    window: int
    bits: float


# Hexadecimal, either case with digits, and Base64 in both variants. Random windows average 3.4, 3.9 and 4.2 bits.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 24, 3.6),
    CharacterClass(string.ascii_lowercase + string.digits, 24, 3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# Harmless candidates: without digits or letters, UUIDs, integrity digests, placeholders, keyboard runs, and
# paths or names made of plain words and numbers.
ALLOW_LIST = (
    "^[^0-9]*$",
    "^[^A-Za-z]*$",
    "(?i)(^|/)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$",
    "^sha(256|384|512)-",
    "(?i)example|placeholder|changeme|xxxxxx",
    "(?i)abcdefgh|01234567|12345678|qwertyui",
    "^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[/_+-]++|$))++$",
)

# The known shapes: an assignment to a telling name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0123456789abcdef]{24,}"

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "entropy")
_CHUNK_SIZE = 1024


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The array of ``(kind, start, end)`` of the secrets in ``text``, by start and then in the order of ``KINDS``.

    Positions count code points from 0 and exclude the end. Spans of one kind never overlap; those of
    different kinds may. A span of the kind 'entropy' covers a whole candidate that no regular expression
    of ``allow_list`` is found in. The list doesn't apply to the other kinds. A null text has no spans.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    alphabet = "".join(
        sorted({character for kind in classes for character in kind.alphabet})
    )
    candidate = f"(?<!{_build_character_class(alphabet)}){_build_character_class(alphabet)}{{{min(kind.window for kind in classes)},}}"

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(match: Column) -> Column:
        allowed = any_of(match.rlike(pattern) for pattern in allow_list)
        return ~allowed & any_of(_has_high_entropy_run(match, kind) for kind in classes)

    found = F.concat(
        _find_match_spans(
            F.when(text.contains("=") | text.contains(":"), text),
            "assign",
            ASSIGNMENT_PATTERN,
            has_long_value,
        ),
        _find_match_spans(
            F.when(text.contains("AKIA"), text), "access", ACCESS_KEY_PATTERN
        ),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(text, "entropy", candidate, looks_random),
    )

    def named(span: Column) -> Column:
        kind = texts(SECRET_KINDS)[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.sort_array(found), named)


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add ``secrets``, the :func:`secret_spans` of the column ``text``. Each row is scanned on its own."""
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), **options))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **options
) -> DataFrame:
    """Replace each stretch of ``text`` that secrets cover by ``placeholder``. All rows stay, and nulls stay null."""
    text = F.col("text").cast("string")

    def cleaned(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            F.array_join(_split_around_spans(text, spans), placeholder),
        ).otherwise(text)

    return docs.withColumn("text", let(find_secret_spans(text, **options), cleaned))


def max_window_entropy(
    run: Column, kind: CharacterClass, enough: float = math.inf
) -> Column:
    """The highest entropy, in bits per character, of any window of ``run``. The search stops at ``enough``.

    ``run`` consists of the class's alphabet and fills at least one window. With c for the count of a
    character in a window of w, the entropy is log w - sum(c log c) / w, and a step changes two terms.
    """
    terms = [
        count * math.log2(count) / kind.window if count else 0.0
        for count in range(kind.window + 1)
    ]
    # What the entropy loses when a count rises from its index to the next.
    loss = typed_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<double>"
    )

    def over(codes: Column) -> Column:
        def slide(state: Column, place: Column) -> Column:
            entering = codes[place]
            leaving = F.coalesce(F.get(codes, place - kind.window), F.lit(-1))
            counts = state["counts"]
            changes = entering != leaving
            change = (
                F.when(leaving >= 0, loss[counts[leaving] - 1]).otherwise(0.0)
                - loss[counts[entering]]
            )
            entropy = state["entropy"] + F.when(changes, change).otherwise(0.0)
            moved = F.struct(
                F.transform(
                    counts,
                    lambda n, code: n
                    + (code == entering).cast("int")
                    - (code == leaving).cast("int"),
                ),
                entropy,
                F.greatest(state["peak"], F.when(place >= kind.window - 1, entropy)),
            )
            return F.when(state["peak"] >= enough, state).otherwise(moved.cast(shape))

        shape = "struct<counts:array<int>,entropy:double,peak:double>"
        empty = F.struct(
            F.array_repeat(F.lit(0), len(kind.alphabet)),
            F.lit(math.log2(kind.window)),
            F.lit(0.0),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), empty.cast(shape), slide
        )["peak"]

    return let(
        F.transform(
            F.split(run, ""),
            lambda character: F.position(character, F.lit(kind.alphabet)) - 1,
        ),
        over,
    )


def _has_high_entropy_run(candidate: Column, kind: CharacterClass) -> Column:
    runs = F.regexp_extract_all(
        candidate,
        F.lit(f"{_build_character_class(kind.alphabet)}{{{kind.window},}}"),
        0,
    )
    enough = kind.bits - 1e-9
    return F.exists(runs, lambda run: max_window_entropy(run, kind, enough) >= enough)


def _build_character_class(alphabet: str) -> str:
    """A character class without ranges, which Java tests with a single table lookup."""
    return (
        "["
        + "".join(
            character if character.isalnum() else "\\" + character
            for character in alphabet
        )
        + "]"
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Doubling the reach takes O(n log n); appending would take O(n²)."""

    def widen(partial: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            partial,
            lambda value, i: F.coalesce(
                combine(value, F.get(partial, i - reach)), value
            ),
        )

    def scanned(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, widen
        )

    return let(values, scanned)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    holds: Callable[[Column], Column] | None = None,
) -> Column:
    """``(start, kind, end)`` of the leftmost non-overlapping matches for which ``holds`` is true."""

    def span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        place = F.struct(
            start.alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )
        return F.when(holds(match), place) if holds else place

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, span))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """The stretches of ``text`` before, between and after the sorted ``spans``; overlapping spans count as one."""
    starts = F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))

    # A substring is found by counting from the front, so the text is addressed in chunks to keep that short.
    def cut(chunks: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            numbers = F.sequence(
                (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
            )
            nearby = F.array_join(
                F.transform(numbers, lambda number: F.get(chunks, number)), ""
            )
            return F.when(
                start <= end, F.substring(nearby, start % _CHUNK_SIZE + 1, end - start)
            )

        return F.array_compact(F.zip_with(starts, ends, stretch))

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0), cut)
