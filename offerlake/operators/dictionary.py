"""Dictionary matching on text columns, for vocabularies of any size.

A small vocabulary is a list, inlined into the query plan as a pattern. A large one stays a table and is joined.
Texts and terms use the same tokenizer. A term's leading tokens are its anchor, and a join on anchors gives the
candidate start positions and term lengths in each text. Those n-grams are extracted and equi-joined to the terms.
An anchor stores only distinct lengths, so the join does not fan out with the number of terms that share it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, let, texts
from offerlake.functions.terms import find_terms
from offerlake.functions.text import WORD_CHARACTER, normalize_for_search
from offerlake.operators.keyed import Lookup
from offerlake.runtime import as_table

# An ordered list of non-empty terms, or a stored table of ``term`` and ``order``. Terms must be unique when lowercased.
Vocabulary = Sequence[str] | DataFrame


class _Tokenizer(NamedTuple):
    """A regex tokenizer: ``pattern`` matches one token, and ``anchor`` is the anchor length in tokens."""

    pattern: str
    anchor: int

    def of(self, text: ColumnOrName) -> Column:
        return F.regexp_extract_all(text, F.lit(self.pattern), 0)


_WORD_TOKENIZER = _Tokenizer(rf"(?s){WORD_CHARACTER}++|.", 1)
_CHARACTER_TOKENIZER = _Tokenizer(r"(?s).", 4)


def with_matched_terms(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    vocabulary: Vocabulary,
    whole_words: bool = True,
) -> DataFrame:
    """Add the array ``output_col`` of terms found in ``text``, ignoring case, in the vocabulary's order and spelling.

    With ``whole_words``, a match cannot be adjacent to a letter, digit or underscore. Null text has no matches.
    """
    if not isinstance(vocabulary, DataFrame):
        return df.withColumn(
            output_col,
            (
                find_terms(text, vocabulary)
                if whole_words
                else _find_contained_terms(text, vocabulary)
            ),
        )
    return with_matched_entries(
        df, output_col, text, vocabulary, whole_words
    ).withColumn(output_col, F.col(output_col)["term"])


def with_matched_entries(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    vocabulary: DataFrame,
    whole_words: bool,
) -> DataFrame:
    """Match terms like :func:`with_matched_terms`, using a join and returning ``(order, term)`` structs."""
    keyed = df.withColumn("_digest", F.unhex(F.sha2(normalize_for_search(text), 256)))
    distinct_texts = as_table(
        keyed.select("_digest", normalize_for_search(text).alias("text")).distinct()
    )
    matched = Lookup(
        _joined(distinct_texts, vocabulary, whole_words), ["_digest"], as_table
    ).attach(keyed, df.columns)
    return matched.withColumn(output_col, F.coalesce("_entries", F.array())).drop(
        "_digest", "_entries"
    )


def build_term_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return the vocabulary as a DataFrame with one row per ``term``."""
    if isinstance(vocabulary, DataFrame):
        return vocabulary.select("term")
    return spark.tvf.explode(texts(vocabulary)).toDF("term")


def _find_contained_terms(text: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    keys = texts(term.lower() for term in vocabulary)
    return let(
        normalize_for_search(text),
        lambda normalized: F.filter(
            texts(vocabulary), lambda _, index: normalized.contains(keys[index])
        ),
    )


def _joined(
    distinct_texts: DataFrame, vocabulary: DataFrame, whole_words: bool
) -> DataFrame:
    """Return ``(_digest, _entries)`` for each row of ``distinct_texts`` that contains at least one term."""
    tokenizer = _WORD_TOKENIZER if whole_words else _CHARACTER_TOKENIZER
    entries = Lookup(
        vocabulary.select(F.lower("term").alias("key"), "order", "term"),
        ["key"],
        as_table,
    )
    tokenized = entries.table.frame.select(tokenizer.of("key").alias("units"))
    lengths = F.collect_set(F.size("units")).alias("lengths")
    anchors = Lookup(
        tokenized.groupBy(
            _ngram_at(F.col("units"), 0, tokenizer.anchor).alias("anchor")
        ).agg(lengths),
        ["anchor"],
    )

    def extract_anchors(tokens: Column) -> Column:
        def build_ngrams(size: int) -> Column:
            return F.transform(
                tokens,
                lambda _, index: F.struct(
                    index.alias("at"), _ngram_at(tokens, index, size).alias("anchor")
                ),
            )

        return F.concat(*map(build_ngrams, range(1, tokenizer.anchor + 1)))

    def extract_candidates(tokens: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return (
                ~F.get(tokens, index).rlike(WORD_CHARACTER).eqNullSafe(True)
                if whole_words
                else F.lit(True)
            )

        def extract_ngrams_at(start: Column) -> Column:
            valid_lengths = F.filter(
                start["lengths"],
                lambda size: is_boundary(start["at"] - 1)
                & is_boundary(start["at"] + size),
            )
            return F.transform(
                valid_lengths, lambda size: _ngram_at(tokens, start["at"], size)
            )

        return F.array_distinct(F.flatten(F.transform("starts", extract_ngrams_at)))

    text_anchors = distinct_texts.select(
        "_digest", F.inline_outer(let(tokenizer.of("text"), extract_anchors))
    )
    starts = F.collect_list(F.struct("at", "lengths")).alias("starts")
    candidate_texts = distinct_texts.join(
        anchors.attach(text_anchors, ["_digest"], "inner")
        .groupBy("_digest")
        .agg(starts),
        "_digest",
    )
    ngrams = as_table(
        candidate_texts.select(
            "_digest",
            F.explode_outer(let(tokenizer.of("text"), extract_candidates)).alias("key"),
        )
    )
    matches = F.sort_array(F.collect_list(F.struct("order", "term"))).alias("_entries")
    return entries.attach(ngrams, ["_digest"], "inner").groupBy("_digest").agg(matches)


def _ngram_at(tokens: Column, index: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(tokens, index + 1, size), "")
