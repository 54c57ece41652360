import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from offerlake.llm import toxicity
from offerlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from offerlake.llm.words import hash_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_random_words,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_by_key, rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults. The last is a bigram whose words are non-toxic on their own.
INSULTS = ["grumblewort", "snarfÉ", "soggy turnip"]
WORDS = [*generate_random_words(random.Random(0), 300), "soggy,", "turnip"]


def generate_document(rng: random.Random, toxic: bool, sentences: int = 8) -> str:
    sentence_words = [
        rng.choices(WORDS, k=rng.randint(3, 12)) for _ in range(sentences)
    ]
    if toxic:
        rng.choice(sentence_words).insert(1, rng.choice(INSULTS))
    return "".join(
        " ".join(words) + rng.choice([". ", "! ", "?\n", "\n"])
        for words in sentence_words
    )


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on a sample of labels, some of which are wrong, null, duplicated or have no matching document."""
    rng = random.Random(1)
    docs = [(doc_id, generate_document(rng, doc_id % 6 == 0)) for doc_id in range(900)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 900),
        *[(doc_id, docs[0][1]) for doc_id in range(1200, 4000, 6)],
        (None, "x"),
    ]
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id % 97 == 0)) for doc_id in range(4000)
    ]
    labels += [(1, None), (None, 1), (0, 0)]
    return train_toxicity(
        with_conflicting_columns(frame(spark, docs), "toxic"),
        frame(spark, labels, LABEL_SCHEMA),
        500,
    )


def test_classifies_unseen_documents_regardless_of_length(spark, model):
    rng = random.Random(2)
    texts = [
        generate_document(rng, doc_id % 2, 20_000 if doc_id < 2 else 8)
        for doc_id in range(200)
    ]
    scored_df = score_toxicity(frame(spark, list(enumerate(texts))), model)
    scores = collect_by_key(scored_df, "doc_id", "score")
    assert [scores[doc_id] >= 0.5 for doc_id in range(200)] == [False, True] * 100
    assert "Exchange" not in physical_plan(scored_df)


def test_reports_toxic_sentence_spans_and_combines_scores_with_noisy_or(spark, model):
    text = "Ça va 😀. What a “GRUMBLEWORT”! A soggy. Turnip soup\n  you soggy turnip"
    docs_df = with_conflicting_columns(
        frame(spark, [(0, "é" * 9), (1, text)]), "score"
    ).coalesce(1)
    _, row = rows(score_toxicity(docs_df, model, report_from=1e-12))
    toxic_sentences = [
        text[s["start"] : s["end"]] for s in row["sentences"] if s["score"] >= 0.5
    ]
    assert toxic_sentences == ["What a “GRUMBLEWORT”!", "you soggy turnip"]
    clean_probability = math.exp(-model.leak) * math.prod(
        1 - sentence["score"] for sentence in row["sentences"]
    )
    assert row["score"] == pytest.approx(1 - clean_probability)


def test_edge_case_rows_score_leak_probability_and_pass_through_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        frame(
            spark,
            [*[(None, text) for text in EDGE_CASE_TEXTS], *[(1, "grumblewort")] * 2],
        ),
        "score",
    )
    scores = [row["score"] for row in rows(score_toxicity(docs_df, model))]
    assert (
        scores[:-2] == pytest.approx([1 - math.exp(-model.leak)] * len(EDGE_CASE_TEXTS))
        and 0 < scores[0] < 0.1
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df)[:-2]


def test_learns_shared_toxic_prefix_from_two_examples(spark):
    rng = random.Random(3)
    # Made-up insults with a common prefix. Each occurs only once.
    toxic_passages = [
        "Blorpish. Blorpy! Blorped. Blorpo.",
        "Blorps. Blorpant! Blorpful. Blorpling.",
    ]
    texts = [
        generate_document(rng, False) + passage
        for passage in [*toxic_passages, *[""] * 60]
    ]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < len(toxic_passages))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity(frame(spark, list(enumerate(texts))), labels_df)
    unseen_df = frame(
        spark,
        [
            (0, generate_document(rng, False)),
            (1, "Blorpness. Blorpward! Blorpdom. Blorpkin."),
        ],
    )
    assert [row["doc_id"] for row in rows(drop_toxic(unseen_df, model))] == [0]


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    rng = random.Random(4)

    def make_text(sentences: int, occurrences: int, suffix: str = "") -> str:
        # A made-up word that is non-toxic at low density and toxic at high density.
        return (
            generate_document(rng, False, sentences)
            + "Such a wombat. " * occurrences
            + suffix
        )

    toxic = [
        *[make_text(20, 4) for _ in range(40)],
        *[make_text(20, 0, "Grumblewort!") for _ in range(40)],
    ]
    texts = [*toxic, *[make_text(20, int(i % 10 == 0)) for i in range(400)]]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity(frame(spark, list(enumerate(texts))), labels_df)
    low_density_text = "".join(make_text(200, 1) for _ in range(50))
    unseen_texts = [
        make_text(20, 1),
        low_density_text,
        make_text(20, 4),
        make_text(10_000, 2000),
        low_density_text + "Grumblewort!",
        make_text(10_000, 50),
    ]
    assert [
        row["doc_id"]
        for row in rows(drop_toxic(frame(spark, list(enumerate(unseen_texts))), model))
    ] == [0, 1]


def test_detects_short_toxic_passage_in_clean_text_of_any_length(spark):
    rng = random.Random(5)
    # Made-up insults that are non-toxic at low density and toxic at high density.
    mild_insults = ["Wombat. ", "Numbat. ", "Quokka. ", "Dunnart. "]
    texts = [
        generate_document(rng, False, 20) + mild_insults[i % 4] * 4 for i in range(60)
    ]
    texts += [
        generate_document(rng, False, 40) + mild_insults[i // 10 % 4] * (i % 10 == 0)
        for i in range(400)
    ]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity(frame(spark, list(enumerate(texts))), labels_df)

    def score_texts(*texts: str) -> list[dict]:
        return rows(
            score_toxicity(
                frame(spark, list(enumerate(texts))).coalesce(1), model
            ).drop("text")
        )

    filler = "".join(
        generate_document(rng, False, 500) + insult + generate_document(rng, False, 500)
        for insult in mild_insults
    )
    for passage in ("".join(mild_insults), mild_insults[0] * 4):
        standalone, *embedded = score_texts(
            *[filler * repeats + passage + filler * repeats for repeats in (0, 2, 20)]
        )
        for row, offset in zip(embedded, (2 * len(filler), 20 * len(filler))):
            assert row["score"] >= 0.5 and len(row["sentences"]) == 4
            assert [s["start"] - offset for s in row["sentences"]] == [
                s["start"] for s in standalone["sentences"]
            ]
        assert [s["score"] for s in embedded[0]["sentences"]] == [
            s["score"] for s in embedded[1]["sentences"]
        ]

    assert (
        score_texts(filler * 2 + "Wombat numbat quokka dunnart! " + filler * 2)[0][
            "score"
        ]
        >= 0.5
    )

    # Sparse insults stay non-toxic, even when they would form a burst across adjacent rows.
    before, _, after = score_texts(
        filler * 20 + mild_insults[0], mild_insults[0] * 4, mild_insults[0] + filler * 2
    )
    assert [(row["score"] < 0.5, row["sentences"]) for row in (before, after)] == [
        (True, [])
    ] * 2


@pytest.mark.parametrize(
    "labels, expected", [([(1, 1)], 0.0), ([(1, 1), (2, 0), (3, 0), (4, 0)], 0.25)]
)
def test_insufficient_labels_produce_constant_model(spark, labels, expected):
    docs_df = frame(spark, [(1, "one"), (2, "two"), (3, "three"), (4, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, frame(spark, labels, LABEL_SCHEMA))
    )
    assert [row["score"] for row in rows(scored_df)] == pytest.approx([expected] * 4)


def test_scores_match_reference_noisy_or_over_sentences(spark):
    rng = random.Random(3)
    weights = {word: rng.uniform(0.1, 5) for word in WORDS[:30]}
    feature_hashes, feature_weights = map(
        np.array, zip(*sorted(zip(hash_strings(pa.array(weights)), weights.values())))
    )
    model = ToxicityModel(
        feature_hashes, feature_weights, np.zeros(30), 0.02, np.ones(30), 0.0
    )

    def reference_score(text: str | None) -> float:
        clean_probability = math.exp(-0.02)
        for sentence in re.split(r"[.!?\n]", text or ""):
            weight = sum(weights.get(word, 0) for word in re.findall(r"\w+", sentence))
            clean_probability *= (1 + math.exp(-4)) / (1 + math.exp(weight - 4))
        return 1 - clean_probability

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_document(rng, False, rng.randint(1, 30)) for _ in range(100)),
    ]
    scores = collect_by_key(
        score_toxicity(frame(spark, list(enumerate(texts))), model), "doc_id", "score"
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))


def test_training_sample_size_does_not_grow_with_text_length(spark, monkeypatch):
    rng, sample_sizes = random.Random(4), []
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda bags, *_: sample_sizes.append(sum(bags["length"].to_pylist())),
    )
    labels_df = frame(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA
    )
    for sentences in (20, 200):
        docs_df = frame(
            spark,
            [
                (doc_id, generate_document(rng, doc_id % 2, sentences))
                for doc_id in range(100)
            ],
        )
        train_toxicity(docs_df, labels_df, bytes_per_class=50_000)
    assert sample_sizes[1] < 1.3 * sample_sizes[0]
