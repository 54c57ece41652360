import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlake.llm import language_model, maxent
from offerlake.llm.language_model import (
    LanguageModel,
    score_texts,
    default_steps_per_epoch,
    train_language_model,
    join_vocabulary_counts,
)
from offerlake.llm.words import GOLDEN_GAMMA, mix64, hash_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, rows

WORDS = generate_random_words(random.Random(0), 60)


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    indices = [rng.randrange(len(WORDS))]
    while len(indices) < length:
        indices.append((7 * indices[-1] + rng.choice((1, 2))) % len(WORDS))
    return " ".join(WORDS[index] for index in indices)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(1)
    return (
        [generate_markov_text(rng, 80) for _ in range(300)]
        + [generate_markov_text(rng, 30_000), "rare Rare once"]
        + EDGE_CASE_TEXTS * 2
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        with_conflicting_columns(frame(spark, [(None, text) for text in training])),
        symbols=50,
    )


def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unseen_words(
    spark, training, model
):
    counts = Counter(token for text in training for token in [*split_words(text), None])
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    texts = [*training[295:], "never seen RARE rare", "</s>"]
    scored = score_texts(
        with_conflicting_columns(frame(spark, list(enumerate(texts))), "score"), model
    )
    actual = collect_by_key(scored, "doc_id", "n_tokens", "n_known", "base_score")
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert actual[doc_id] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-10),
        )


def reference_probability(
    model: LanguageModel, symbol: int, history: list[int]
) -> float:
    """Compute the hierarchical softmax probability of ``symbol``, one factor at a time from leaf to root."""

    def mix64_scalar(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    tree, node, probability = model.tree, symbol, 1.0
    while node != len(tree.parents) - 1:
        parent = int(tree.parents[node])
        logits = tree.log_shares[parent].astype(float)
        salt = mix64_scalar((parent + 1) * int(GOLDEN_GAMMA)) | 1
        for table, distances in zip(model.weights, maxent.CONTEXT_TEMPLATES):
            context = 0
            for distance in distances:
                context = context * int(GOLDEN_GAMMA) + (
                    history[-distance] + 2 if distance <= len(history) else 1
                )
            logits += table[
                (mix64_scalar(context) * salt % 2**64 >> 32) * len(table) >> 32
            ]
        probability *= math.exp(logits[tree.choices[node]]) / sum(map(math.exp, logits))
        node = len(tree.parents) - len(tree.log_shares) + parent
    return probability


def reference_score(model: LanguageModel, counts: Counter, text: str | None) -> float:
    frequent = model.frequent["word"].to_pylist()
    buckets = model.buckets["bucket"].to_pylist()
    total_mass = counts.total() + len(counts)
    history = []
    score = 0.0
    for word in [*split_words(text), ""]:
        word_id = (
            frequent.index(word)
            if word in frequent
            else int(hash_strings(pa.array([word])).view(np.int64)[0])
        )
        if word in frequent:
            word_mass = total_mass * reference_probability(model, word_id, history)
        elif counts[word]:
            bucket_index = buckets.index(word_id % model.bucket_count)
            within_bucket_prob = (counts[word] + 1) / model.buckets["mass"][
                bucket_index
            ].as_py()
            word_mass = (
                total_mass
                * reference_probability(model, len(frequent) + bucket_index, history)
                * within_bucket_prob
            )
        else:
            word_mass = 1
        score += math.log10(word_mass / (total_mass + 1))
        history.append(word_id)
    return score


def test_trained_scores_match_per_token_reference(spark, training, model):
    counts = Counter(token for text in training for token in [*split_words(text), ""])
    texts = [
        *training[:3],
        generate_markov_text(random.Random(3), 99),
        f"{WORDS[0]} never seen RARE {WORDS[1]}",
        *EDGE_CASE_TEXTS,
    ]
    small_model = train_language_model(
        frame(spark, list(enumerate(training))),
        symbols=20,
        bucket_count=7,
        most_rows=50,
    )
    assert (
        len(small_model.frequent),
        len(small_model.buckets),
        small_model.weights.shape[1],
    ) == (20, 7, 50)
    for trained in (model, small_model):
        actual = collect_by_key(
            score_texts(frame(spark, list(enumerate(texts))), trained),
            "doc_id",
            "score",
        )
        assert actual == pytest.approx(
            {n: reference_score(trained, counts, text) for n, text in enumerate(texts)},
            rel=1e-4,
        )


def test_held_out_score_degrades_gracefully_as_weight_table_shrinks(
    spark, training, model
):
    docs = frame(spark, list(enumerate(training)))
    held_out = frame(spark, [(0, generate_markov_text(random.Random(4), 2000))])
    models = [
        model,
        *(
            train_language_model(docs, symbols=50, most_rows=max_rows)
            for max_rows in (128, 16)
        ),
    ]
    large, medium, small = (
        score_texts(held_out, trained).first() for trained in models
    )
    assert large.score > medium.score > small.score > small.base_score


def test_training_scans_corpus_twice_regardless_of_update_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = frame(
        spark, [(doc_id, f"{word} {word}") for doc_id, word in enumerate(WORDS)]
    ).coalesce(1)
    train_language_model(docs.mapInArrow(count_rows, docs.schema), steps=3, epochs=2)
    assert rows_read.value == 2 * len(WORDS)
    assert [
        default_steps_per_epoch(tokens) for tokens in (0, 10**8, 10**9, 10**13)
    ] == [3, 3, 6, 20]


def test_vocabulary_join_salts_skewed_keys(spark):
    occurrences = spark.range(9000).selectExpr(
        "id AS row", "if(id % 3 = 0, 'flood', string(id % 3000)) AS word"
    )
    vocabulary = (
        occurrences.select("word")
        .distinct()
        .filter("word != '1'")
        .withColumn("count", F.length("word"))
    )
    joined = rows(join_vocabulary_counts(occurrences, vocabulary))
    assert sorted(row["row"] for row in joined) == [
        row_id for row_id in range(9000) if row_id % 3000 != 1
    ]
    assert all(row["count"] == len(row["word"]) for row in joined)
    assert max(Counter((row["word"], row["salt"]) for row in joined).values()) < 250


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(2)
    text = generate_markov_text(rng, 500)
    shuffled = " ".join(rng.sample(text.split(), 500))
    scores = collect_by_key(
        score_texts(frame(spark, [(0, text), (1, shuffled)]), model),
        "doc_id",
        "base_score",
        "score",
    )
    assert scores[0][0] == pytest.approx(scores[1][0])
    assert scores[1][1] < scores[0][0] < scores[0][0] / 2 < scores[0][1] < 0


@pytest.mark.parametrize(
    "pairs",
    [("ant left", "bee right"), ("left ant", "right bee"), ("ant cat", "bee dog")],
)
def test_model_distinguishes_rare_words_as_context_and_target(spark, pairs):
    texts = [*pairs * 50, *["left", "right"] * 60]
    model = train_language_model(
        frame(spark, list(enumerate(texts))), symbols=3, steps=1
    )
    assert set(model.frequent["word"].to_pylist()) == {"", "left", "right"}
    (a, b), (c, d) = (pair.split() for pair in pairs)
    docs = frame(spark, list(enumerate([*pairs, f"{a} {d}", f"{c} {b}"])))
    scores = collect_by_key(score_texts(docs, model), "doc_id", "score")
    assert min(scores[0], scores[1]) > max(scores[2], scores[3]) + 0.5


def test_zero_weights_reproduce_base_scores_for_frequent_rare_and_unseen_words(
    spark, training, model
):
    docs = frame(spark, list(enumerate([*training[295:], "never seen RARE rare"])))
    scored = rows(
        score_texts(docs, model._replace(weights=np.zeros_like(model.weights)))
    )
    assert [row["score"] for row in scored] == pytest.approx(
        [row["base_score"] for row in scored], rel=1e-5
    )


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, model):
    docs = frame(
        spark, [(1, "rare once"), (1, "rare once"), (None, "rare once"), (1, "other")]
    ).coalesce(1)
    scored = sorted(rows(score_texts(docs, model)), key=lambda row: row["n_tokens"])
    assert [row["n_tokens"] for row in scored] == [2, 3, 3, 3]
    assert [row["score"] for row in scored[2:]] == pytest.approx(
        [scored[1]["score"]] * 2
    )


def test_weights_are_independent_of_partitioning_and_aggregation_fan_in(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(language_model, "FAN_IN", 3)
    retrained = train_language_model(
        frame(spark, list(enumerate(training))).repartition(5), symbols=50
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-3)


def test_empty_input_produces_empty_model_and_no_scores(spark):
    empty_model = train_language_model(frame(spark, []), steps=1)
    assert rows(score_texts(frame(spark, []), empty_model)) == []
    assert collect_by_key(
        score_texts(frame(spark, [(1, "a b")]), empty_model),
        "doc_id",
        "n_known",
        "score",
    ) == {1: (0, 0.0)}


@pytest.mark.parametrize("size", [1, 2, 16, 17, 300])
def test_next_symbol_distribution_is_normalized_and_initially_unigram(size):
    rng = np.random.default_rng(size)
    masses = rng.integers(1, 1000, size)
    tree, weights = maxent.ClassTree.of(masses), maxent.zero_weights(64)
    symbols = np.stack(
        [np.zeros(size, int), np.full(size, size - 1), np.arange(size)], axis=1
    ).ravel()

    def compute_distribution() -> np.ndarray:
        return (
            10
            ** maxent.log10_probabilities(tree, weights, symbols, np.full(size, 3))[
                2::3
            ]
        )

    np.testing.assert_allclose(compute_distribution(), masses / masses.sum(), rtol=1e-4)
    weights += rng.normal(size=weights.shape).astype(np.float32)
    assert compute_distribution().sum() == pytest.approx(1, rel=1e-4)


def test_observed_minus_expected_counts_match_finite_difference_gradient():
    rng = np.random.default_rng(0)
    tree = maxent.ClassTree.of(rng.integers(1, 99, 40))
    symbols = rng.integers(40, size=90)
    sizes = np.array([1, 89])
    weights, direction = rng.normal(size=(2, *maxent.zero_weights(8).shape)).astype(
        np.float32
    )
    counts = np.zeros((2, *weights.shape), np.float32)
    maxent.accumulate_feature_counts(counts, tree, weights, symbols, sizes)
    score_plus, score_minus = (
        maxent.log10_probabilities(tree, weights + d * direction, symbols, sizes).sum()
        for d in (0.01, -0.01)
    )
    assert ((counts[0] - counts[1]) * direction).sum() == pytest.approx(
        (score_plus - score_minus) * math.log(10) / 0.02, rel=0.01
    )


@pytest.mark.parametrize("table_rows", [1, 50, 100_000])
def test_scatter_add_accumulates_duplicate_row_indices(table_rows):
    rng = np.random.default_rng(table_rows)
    actual, expected = np.zeros((2, table_rows, maxent.WIDTH), np.float32)
    scratch = np.zeros(table_rows, np.uint16)
    for size in (maxent.BATCH_TOKENS, 9, 1):
        # Use integer values so the floating-point sums are exact in any order.
        indices = rng.integers(table_rows, size=size)
        values = rng.integers(9, size=(size, maxent.WIDTH))
        maxent._scatter_add_rows(actual, indices, values.astype(np.float32), scratch)
        np.add.at(expected, indices, values)
    np.testing.assert_array_equal(actual, expected)
