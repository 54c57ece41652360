"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence is scored from the weights of its cues, which are selected unigram, prefix and bigram features.
A hit is one occurrence of a cue. Sentence scores are combined with a noisy-OR, so the weights can be trained
on document labels alone while the sentence scores locate the toxic content. A constant leak term accounts for
toxicity that no cue explains.

A noisy-OR grows with every sentence, so two measures prevent length bias. Sentences without cues score exactly 0,
and cues that also occur in clean texts are discounted by their expected count in a clean text of the same length.
Scattered hits use the full text length. Statistically significant bursts, in a passage that is toxic on its own,
use the length of the surrounding window instead, so clean text elsewhere cannot dilute the passage. Cues that
never occur in clean texts are not discounted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.batches import (
    segment_starts,
    list_array,
    segment_ids,
    map_text_batches,
    iter_text_slices,
    with_struct_fields,
)
from offerlake.llm.words import GOLDEN_GAMMA, Words
from offerlake.operators.search.arrays import sample_by_hash
from offerlake.runtime import checkpoint, get_shuffle_partitions

STEM_BYTES = (4, 5, 6, 7)
# Total cue weight at which a sentence scores about 0.5.
TIPPING_WEIGHT = 4.0
# Cap on a feature's count per text, where each distinct word with the feature counts once. Several words sharing a
# prefix are stronger evidence than one word, so a family of offensive words can be learned from a few examples.
MAX_FEATURE_COUNT = 5
# Minimums for a candidate cue: count in toxic examples, number of toxic examples containing it,
# toxic-to-clean frequency ratio, and G-test statistic.
FEWEST_USES = 3
FEWEST_EXAMPLES = 2
LEAST_RATIO = 3.0
LEAST_EVIDENCE = 8.0
# A cue is discounted by half when a clean text of the same length has this many expected hits.
HALVING_HITS = 0.125
# Sizes, in words, of the windows centred on each hit, covering short bursts through long passages.
WINDOW_SIZES = (100, 400, 1600)
# Hits form a burst, regardless of text length, if the probability of as many neighbours in clean text is below this.
BURST_CHANCE = 1e-3
# Minimum hazard for a window to be toxic on its own, equivalent to a score of 0.5.
PASSAGE_HAZARD = np.log(2)
# Cues that co-occur within a window of this size in clean texts count as one phrase rather than a burst.
PHRASE_WINDOW = 10
# Training steps between burst recomputations, which are needed because cues are pruned during training.
RECOUNT_STEPS = 50
_FILTER_BITS = 20


class ToxicityModel(NamedTuple):
    """Trained parameters of the noisy-OR toxicity classifier.

    ``cues`` holds the sorted feature hashes and ``clean_rates`` their hits per word in the clean examples.
    ``leak`` is the hazard, -log(1 - p), of a document with no cues. ``parts`` is the fraction of a phrase that
    each cue's word represents in the clean examples, and ``phrase_rate`` is the number of such phrases per word.
    """

    cues: np.ndarray
    weights: np.ndarray
    clean_rates: np.ndarray
    leak: float
    parts: np.ndarray
    phrase_rate: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5000,
    bytes_per_class: int = 32 << 20,
    sparsity: float = 1.5,
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels, where ``toxic`` is 0 or 1.

    Up to ``examples_per_class`` documents per class are sampled by hash and reweighted to the true class ratio.
    Documents are never truncated, but sampling stops once a class reaches ``bytes_per_class``, which bounds
    training memory. ``sparsity`` is the regularisation strength. IDs are not used as features.

    Null labels and IDs are ignored. Texts are deduplicated, and conflicting labels resolve to toxic.
    If either class has no examples, the model scores every text 0.
    """
    examples, clean_weight = _sample_examples(docs, labels, examples_per_class)
    class_filters = F.col("toxic"), ~F.col("toxic")
    class_bytes = [
        F.zeroifnull(F.sum(F.when(in_class, F.octet_length("text"))))
        for in_class in class_filters
    ]
    n_toxic, n_clean, max_class_bytes = examples.agg(
        *map(F.count_if, class_filters), F.greatest(*class_bytes)
    ).first()
    if not (n_toxic and n_clean):
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0.0, np.zeros(0), 0.0
        )
    if max_class_bytes > bytes_per_class:
        examples = _limit_bytes_per_class(examples, bytes_per_class)
        clean_per_toxic = n_clean / n_toxic
        n_toxic, n_clean = examples.agg(*map(F.count_if, class_filters)).first()
        clean_weight *= clean_per_toxic * n_toxic / n_clean
    cues = _select_candidate_cues(examples, n_toxic, n_clean)

    def find_hits(texts: pa.Array) -> list:
        hits = _Hits.of(texts, cues)
        hit_counts = np.bincount(hits.texts[hits.sentences], minlength=len(texts))
        hit_fields = hits.cues, hits.sentences, hits.places
        return [
            hits.lengths,
            *(list_array(hit_counts, values.astype(np.int32)) for values in hit_fields),
        ]

    hits_col = map_text_batches(
        find_hits,
        "length long, cues array<int>, sentences array<int>, places array<int>",
    ).alias("found")
    bags = examples.select(F.xxhash64("text").alias("order"), "toxic", hits_col).select(
        "order", "toxic", "found.*"
    )
    return _fit(bags.toArrow().sort_by("order"), cues, clean_weight, sparsity)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, report_from: float = 0.1
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the flagged ``sentences`` for the ``text`` column, without a shuffle.

    ``sentences`` lists ``(start, end, score)`` for sentences scoring at least ``report_from``, using end-exclusive
    code point offsets. Rows are scored independently. Null and empty texts get the leak score and no sentences.
    """
    return with_struct_fields(docs, _predict_toxicity(model, report_from))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_predict_toxicity(model, report_from=1.0)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel, report_from: float) -> Column:
    def score_batch(texts: pa.Array) -> list:
        hits = _Hits.of(texts, model.cues)
        text_ids = hits.texts[hits.sentences]
        surprise = _hit_surprise(
            model,
            hits.cues,
            hits.sentences,
            _offset_positions_by_group(hits.places, text_ids),
            hits.lengths[text_ids],
        )
        sentence_weights, mean_surprise = _aggregate_by_sentence(
            hits.sentences, model.weights[hits.cues], surprise
        )
        hazards = mean_surprise * _hazard(sentence_weights)
        scores = -np.expm1(-hazards)
        is_flagged = scores >= report_from
        spans = pa.StructArray.from_arrays(
            [*hits.spans[:, is_flagged], scores[is_flagged]], ["start", "end", "score"]
        )
        sentences = list_array(
            np.bincount(hits.texts[is_flagged], minlength=len(texts)), spans
        )
        return [
            -np.expm1(-model.leak - np.bincount(hits.texts, hazards, len(texts))),
            sentences,
        ]

    return map_text_batches(
        score_batch,
        "score double, sentences array<struct<start:long,end:long,score:double>>",
    )


def _hazard(weight: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) of a logistic sentence score, shifted to 0 for no cues. Summing hazards gives the noisy-OR."""
    return np.logaddexp(0, weight - TIPPING_WEIGHT) - np.logaddexp(0, -TIPPING_WEIGHT)


def _surprise(clean_rates: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each cue's discount factor for a text of ``lengths`` words, or 1 if it never occurs in clean texts."""
    return 1 / (1 + clean_rates * lengths / HALVING_HITS)


def _hit_surprise(
    model: ToxicityModel,
    cue_ids: np.ndarray,
    sentences: np.ndarray,
    places: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each hit's discount factor, based on local density inside a toxic window and on text length elsewhere.

    Long clean texts contain many small clusters of hits, which would add up if local density were used everywhere.
    """
    rates = model.clean_rates[cue_ids]
    weights = model.weights[cue_ids]
    same_cue_lengths = _effective_span_lengths(
        _offset_positions_by_group(places, cue_ids), lengths, rates
    )
    any_cue_lengths = _effective_span_lengths(
        places, lengths, model.phrase_rate, model.parts[cue_ids]
    )
    local_surprise = _surprise(rates, np.minimum(same_cue_lengths, any_cue_lengths))
    sentence_weights, _ = _aggregate_by_sentence(sentences, weights, local_surprise)
    word_positions, hit_to_word = np.unique(places, return_inverse=True)
    hazards = np.bincount(
        hit_to_word,
        weights
        * local_surprise
        * (_hazard(sentence_weights) / sentence_weights)[sentences],
    )
    is_toxic_window = (
        _window_sums(word_positions, hazards, max(WINDOW_SIZES)) >= PASSAGE_HAZARD
    )
    return np.where(
        _window_sums(word_positions, is_toxic_window, max(WINDOW_SIZES))[hit_to_word]
        > 0,
        local_surprise,
        _surprise(rates, lengths),
    )


def _offset_positions_by_group(places: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Offset the positions in ``places`` so that no window spans two groups."""
    return places + group_ids.astype(np.int64) * (
        int(places.max(initial=0)) + max(WINDOW_SIZES)
    )


def _group_hits_by_word(
    places: np.ndarray, phrase_fractions: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word positions, the minimum phrase fraction at each, and each hit's index into them."""
    word_positions, hit_to_word = np.unique(places, return_inverse=True)
    min_fractions = np.ones(len(word_positions))
    np.minimum.at(min_fractions, hit_to_word, phrase_fractions)
    return word_positions, min_fractions, hit_to_word


def _window_sums(words: np.ndarray, values: np.ndarray, window: int) -> np.ndarray:
    """Sum ``values`` over a window centred on each of the sorted positions in ``words``."""
    prefix_sums = np.append(0, np.cumsum(values))
    radius = window // 2
    return (
        prefix_sums[np.searchsorted(words, words + radius, "right")]
        - prefix_sums[np.searchsorted(words, words - radius)]
    )


def _effective_span_lengths(
    places: np.ndarray,
    lengths: np.ndarray,
    rates: np.ndarray | float,
    phrase_fractions: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Estimate how many words the hits at ``places`` are spread over, given their ``rates`` in clean text.

    The result is the text length for an isolated hit and the window size for a hit in a burst. In between, the rest
    of the text is weighted by the probability of as many neighbouring hits in a clean window, bounded by m^k / k!
    for k observed and m expected. A word counts as one hit, or its phrase fraction, however many cues it matches.
    """
    word_positions, word_fractions, hit_to_word = _group_hits_by_word(
        places, phrase_fractions
    )
    counts = np.arange(1, max(WINDOW_SIZES) + 1)
    span_lengths = lengths
    factorial_roots = np.append(1, np.exp(np.cumsum(np.log(counts)) / counts))
    for window in WINDOW_SIZES:
        # Round twice so that floating-point error in the prefix sums, which depends on other texts, can't break .5 ties.
        window_hits = (
            _window_sums(word_positions, word_fractions, window)
            .round(6)
            .round()
            .astype(np.int64)
        )
        n_neighbours = np.maximum(window_hits - 1, 0)[hit_to_word]
        tail_prob = (
            np.minimum(rates * window / factorial_roots[n_neighbours], 1)
            ** n_neighbours
        )
        extra_lengths = np.maximum(lengths - window, 0) * np.where(
            tail_prob < BURST_CHANCE, 0, tail_prob
        )
        span_lengths = np.minimum(span_lengths, window + extra_lengths)
    return span_lengths


def _aggregate_by_sentence(
    sentences: np.ndarray, weights: np.ndarray, surprise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's total weight and the weighted mean surprise of its hits, which scales its hazard."""
    sentence_weights = np.maximum(np.bincount(sentences, weights), 1e-6)
    return (
        sentence_weights,
        np.bincount(sentences, weights * surprise) / sentence_weights,
    )


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are non-alphanumeric ASCII or in U+0080..00BF or U+2000..2FFF (symbols and spaces)."""
    mask = (
        (data < 0x80)
        & (data - np.uint8(ord("a")) >= 26)
        & (data - np.uint8(ord("0")) >= 10)
    )
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        mask[np.add.outer(np.flatnonzero(data == lead_byte), np.arange(n_bytes))] = True
    return mask


def _hash_features(words: Words) -> Iterator[np.ndarray]:
    """Yield per-word hashes for each feature type (unigram, prefixes, bigram), with 0 where the feature is absent."""
    hashes = words.hashes()
    prefixes = words.leading_bytes()
    lengths = words.ends - words.starts
    yield hashes
    for n_bytes in STEM_BYTES:
        yield (prefixes & np.uint64((1 << 8 * n_bytes) - 1)) * GOLDEN_GAMMA * (
            lengths >= n_bytes
        )
    is_adjacent = (words.starts[1:] == words.ends[:-1] + 1) & (
        words.data[words.ends[:-1]] == ord(" ")
    )
    yield (hashes[:-1] * GOLDEN_GAMMA + hashes[1:]) * is_adjacent


def _count_features(words: Words) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse per-text counts for each feature type as (distinct hashes, feature indices, text indices, counts)."""
    word_counts = words.counts()
    text_ids = segment_ids(word_counts)
    is_first = np.zeros(len(words.starts), bool)
    *word_features, bigrams = _hash_features(words)
    is_first[
        np.unique(
            word_features[0] + text_ids.view(np.uint64) * GOLDEN_GAMMA,
            return_index=True,
        )[1]
    ] = True
    feature_groups = [
        (hashes[is_first], text_ids[is_first], MAX_FEATURE_COUNT)
        for hashes in word_features
    ]
    for hashes, feature_text_ids, max_count in [
        *feature_groups,
        (bigrams, text_ids[:-1], 1),
    ]:
        features, feature_ids = np.unique(hashes, return_inverse=True)
        pair_keys, pair_counts = np.unique_counts(
            feature_ids * len(word_counts) + feature_text_ids
        )
        yield features, *np.divmod(pair_keys, len(word_counts)), np.minimum(
            pair_counts, max_count
        )


class _Hits(NamedTuple):
    """Cue occurrences in a batch of texts, in reading order.

    Hit ``i`` is cue ``cues[i]`` in sentence ``sentences[i]``, at word position ``places[i]`` of its text.
    Only sentences with a hit are indexed. ``texts`` and ``spans`` hold their text index and code point range.
    ``lengths`` holds the word count of each text.
    """

    cues: np.ndarray
    sentences: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    spans: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: np.ndarray) -> "_Hits":
        words = Words.of(texts, _is_separator)
        cue_filter = np.zeros(1 << _FILTER_BITS, bool)
        cue_filter[cues >> (64 - _FILTER_BITS)] = True
        matches = []
        for hashes in _hash_features(words):
            positions = np.flatnonzero(
                cue_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            candidate_ids = np.searchsorted(cues[:-1], hashes[positions])
            matches.append(
                np.stack([positions, candidate_ids])[
                    :, cues[candidate_ids] == hashes[positions]
                ]
            )
        matches = np.concatenate(matches, axis=1)
        positions, cue_ids = matches[:, np.argsort(matches[0], kind="stable")]

        data = words.data
        terminators = np.flatnonzero(
            (data == ord("."))
            | (data == ord("!"))
            | (data == ord("?"))
            | (data == ord("\n"))
        )
        terminator_ids, sentence_ids = np.unique(
            np.searchsorted(terminators, words.starts[positions]), return_inverse=True
        )
        starts = words.starts[
            np.searchsorted(
                words.starts,
                np.where(terminator_ids > 0, terminators[terminator_ids - 1], 0),
            )
        ]
        ends = terminators[terminator_ids] + (
            data[terminators[terminator_ids]] != ord("\n")
        )
        text_ids = np.searchsorted(words.text_starts, starts, side="right") - 1
        offsets = np.stack([words.text_starts[text_ids], starts, ends])
        offsets -= np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), offsets)
        lengths = words.counts()
        positions = positions - segment_starts(lengths)[text_ids[sentence_ids]]
        return cls(
            cue_ids,
            sentence_ids,
            positions,
            text_ids,
            offsets[1:] - offsets[0],
            lengths,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return sampled ``(text, toxic)`` examples and the clean-class weight that restores the true class ratio."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_toxic, n_clean = valid_labels.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    sampled_labels = sample_by_hash(
        valid_labels.filter("toxic"), n_toxic, max_per_class, "doc_id"
    ).union(
        sample_by_hash(
            valid_labels.filter("NOT toxic"), n_clean, max_per_class, "doc_id"
        )
    )
    sampled_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = sampled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    repartitioned = examples.repartition(
        get_shuffle_partitions(docs.sparkSession), F.xxhash64("text")
    )
    return checkpoint(repartitioned), max(n_clean, max_per_class) / max(
        n_toxic, max_per_class
    )


def _limit_bytes_per_class(examples: DataFrame, limit: int) -> DataFrame:
    """Take each class's ``examples`` in hash order until their total size reaches ``limit`` bytes."""
    hashed = examples.withColumn("lot", F.xxhash64("text"))
    preceding_rows = (
        Window.partitionBy("toxic")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_offsets = hashed.select(
        "lot",
        F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_rows)).alias(
            "before"
        ),
    )
    return checkpoint(
        hashed.join(
            F.broadcast(byte_offsets.filter(F.col("before") < limit)),
            "lot",
            "left_semi",
        ).drop("lot")
    )


def _select_candidate_cues(examples: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Return the sorted hashes of features that are significantly more frequent in toxic examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for texts in iter_text_slices(batch["text"]):
                words = Words.of(texts, _is_separator)
                is_toxic = labels[: len(texts)]
                labels = labels[len(texts) :]
                for features, feature_ids, text_ids, counts in _count_features(words):
                    increments = {
                        "toxic": counts * is_toxic[text_ids],
                        "clean": counts * ~is_toxic[text_ids],
                        "texts": is_toxic[text_ids],
                    }
                    totals = {
                        name: np.bincount(feature_ids, values).astype(np.int64)
                        for name, values in increments.items()
                    }
                    yield pa.record_batch({"feature": features.view(np.int64)} | totals)

    partial_counts = examples.mapInArrow(
        count_partition, "feature long, toxic long, clean long, texts long"
    ).filter("feature != 0")
    feature_counts = partial_counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean", "texts")]
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    pooled_rate = (toxic_count + clean_count) / (toxic + clean)
    class_counts = (toxic_count, toxic), (clean_count, clean)
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(observed / total / pooled_rate))
        for observed, total in class_counts
    )
    has_min_support = (toxic_count >= FEWEST_USES) & (F.col("texts") >= FEWEST_EXAMPLES)
    is_discriminative = has_min_support & (
        toxic_count / toxic >= LEAST_RATIO * clean_count / clean
    )
    candidates = feature_counts.filter(
        is_discriminative & (g_statistic >= LEAST_EVIDENCE)
    ).select("feature")
    return np.sort(candidates.toArrow()["feature"].to_numpy().view(np.uint64))


def _fit(
    bags: pa.Table,
    cues: np.ndarray,
    clean_weight: float,
    sparsity: float,
    steps: int = 300,
) -> ToxicityModel:
    """Fit non-negative cue weights and the leak by maximising the label likelihood with projected Adam ascent.

    Each cue is penalised by ``sparsity * log(1 + weight)``. Among correlated cues, this favours those that explain
    the most documents and drives the weights of words that merely co-occur with toxic content to 0.
    """
    is_toxic = bags["toxic"].to_numpy()
    lengths = bags["length"].to_numpy()
    n_cues = len(cues)
    cue_ids, local_sentence_ids, positions = (
        bags[name].combine_chunks().flatten().to_numpy()
        for name in ("cues", "sentences", "places")
    )
    hit_to_bag = segment_ids(bags["cues"].combine_chunks().value_lengths().to_numpy())
    _, first_hits, sentence_ids = np.unique(
        hit_to_bag << 32 | local_sentence_ids, return_index=True, return_inverse=True
    )
    sentence_to_bag = hit_to_bag[first_hits]
    positions, is_clean_hit = (
        _offset_positions_by_group(positions, hit_to_bag),
        ~is_toxic[hit_to_bag],
    )
    n_clean_words = max(int(lengths[~is_toxic].sum()), 1)
    clean_rates = np.bincount(cue_ids[is_clean_hit], minlength=n_cues) / n_clean_words

    def build_model(weights: np.ndarray, leak: float) -> ToxicityModel:
        cue_mask = weights > 0
        hit_mask = is_clean_hit & cue_mask[cue_ids]
        word_positions, ones, hit_to_word = _group_hits_by_word(positions[hit_mask])
        cooccurrences = np.bincount(
            cue_ids[hit_mask],
            _window_sums(word_positions, ones, PHRASE_WINDOW)[hit_to_word],
            n_cues,
        )
        phrase_fractions = np.maximum(
            np.bincount(cue_ids[hit_mask], minlength=n_cues), 1
        ) / np.maximum(cooccurrences, 1)
        phrase_rate = (
            _group_hits_by_word(
                positions[hit_mask], phrase_fractions[cue_ids[hit_mask]]
            )[1].sum()
            / n_clean_words
        )
        return ToxicityModel(
            cues[cue_mask],
            weights[cue_mask],
            clean_rates[cue_mask],
            float(leak),
            phrase_fractions[cue_mask],
            float(phrase_rate),
        )

    weights, leak = np.full(n_cues, TIPPING_WEIGHT / 2), 0.05
    first_moment = np.zeros(n_cues)
    second_moment = np.zeros(n_cues)
    for step in range(1, steps + 1):
        if (step - 1) % RECOUNT_STEPS == 0:
            surprise = _surprise(clean_rates[cue_ids], lengths[hit_to_bag])
            is_active = (weights > 0)[cue_ids]
            active_hits = (
                np.cumsum(weights > 0)[cue_ids[is_active]] - 1,
                sentence_ids[is_active],
                positions[is_active],
                lengths[hit_to_bag[is_active]],
            )
            surprise[is_active] = _hit_surprise(
                build_model(weights, leak), *active_hits
            )
        sentence_weights, mean_surprise = _aggregate_by_sentence(
            sentence_ids, weights[cue_ids], surprise
        )
        sentence_hazards = _hazard(sentence_weights)
        bag_hazards = np.minimum(
            leak
            + np.bincount(
                sentence_to_bag, mean_surprise * sentence_hazards, len(is_toxic)
            ),
            50,
        )
        bag_grad = np.where(is_toxic, 1 / np.expm1(bag_hazards), -clean_weight)
        # Product rule: a weight increases its sentence's hazard and shifts the mean surprise towards its own hit's.
        hazard_term = mean_surprise / (1 + np.exp(TIPPING_WEIGHT - sentence_weights))
        surprise_coef = sentence_hazards / sentence_weights
        hit_grad = hazard_term[sentence_ids] + surprise_coef[sentence_ids] * (
            surprise - mean_surprise[sentence_ids]
        )
        gradient = np.bincount(
            cue_ids, bag_grad[hit_to_bag] * hit_grad, n_cues
        ) - sparsity / (1 + weights)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = np.maximum(
            weights
            + 0.2 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9),
            0,
        )
        leak = max(leak * bag_grad[is_toxic].sum() / -bag_grad[~is_toxic].sum(), 1e-4)
    return build_model(weights, leak)
