"""Tie-breaking, result limits and encoders in recommendations."""

import re
import sys
import tracemalloc
from importlib.util import find_spec
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from offerlake.operators.learning import embeddings
from offerlake.operators.learning.embeddings import model_encoder
from offerlake.operators.search.arrays import CHUNK_ROWS
from offerlake.operators.search.signals import (
    NeedleFinder,
    shared_terms,
    substring_matches,
)
from offerlake.plans import recommending, vectors
from offerlake.rules import Rules, SimilarityRules
from tests.support import (
    json_lines,
    collect_by_key,
    md5,
    make_offer,
    make_bronze_record,
    rows,
    read_table_rows,
    make_embedding,
)


def ranked(df, *columns):
    return [
        tuple(row)
        for row in df.orderBy("profile_id", "rank").select(*columns).collect()
    ]


def make_word_count_encoder(*words):
    """Return a stub encoder that embeds a text as the occurrence counts of ``words``."""
    padding = make_embedding()[len(words) :]
    return model_encoder(
        lambda: lambda texts: [
            [*map(text.lower().count, words), *padding] for text in texts
        ],
        2,
    )


def test_rule_score_sums_matching_criteria(spark, data, out):
    preferences = {
        "titre": "data  ENGINEER",
        "competences": "python, sql, ,cobol",
        "contrat": " CDI",
        "ville": "paris ",
    }
    profiles = [
        {"profile_id": 1, **preferences},
        {"profile_id": 2, "competences": "r, r", "top_k": 1},
    ]
    data.add(
        "candidate_profiles",
        [
            *profiles,
            {"profile_id": 3, "titre": ""},
            {"profile_id": 4, **preferences, "top_k": 51},
        ],
    )
    unrelated = {"titre": "Boulanger de nuit", "description": "x" * 50, "ville": "Nice"}
    offers = [
        make_bronze_record(1, contrat="cdi"),
        make_bronze_record(2, contrat="CDI"),
        make_bronze_record(3, **unrelated, competences_extraites="COBOL"),
    ]
    data.add(
        "bronze_offers",
        [
            *offers,
            make_bronze_record(4, **unrelated),
            make_bronze_record(5, contrat="CDI", url=None),
        ],
    )

    matches_df = recommending.recommend_by_rules(spark, data, out)
    assert ranked(matches_df, "profile_id", "record_id", "score") == [
        (1, 2, 8),
        (1, 1, 6),
        (1, 3, 1),
        (2, 1, 2),
    ]
    rejected = {
        row["profile_id"]: row["status"]
        for row in json_lines(f"{out}/reports/rejected_profiles")
    }
    assert rejected == {3: "no_input", 4: "bad_top_k"}
    evaluation_df = recommending.evaluate_rule_matches(spark, data)
    metrics = collect_by_key(
        evaluation_df, "profile_id", "precision_at_5", "found", "recall_at_5"
    )
    assert metrics == {1: (0.6, 2, 1.0), 2: (0.2, 1, 0.25)}


def test_ties_are_broken_by_lowest_id_across_chunks(spark, data):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(3, 384)).astype(np.float32)
    ids = [f"o{number:04d}" for number in rng.permutation(5000)]
    data.add("offres_emploi", [make_offer(id) for id in ids])
    rescaled = {
        id: base_vectors[int(id[1:]) % 3] * 2 ** (index % 4)
        for index, id in enumerate(ids)
    }
    data.add(
        "offer_vectors",
        [{"id": id, "embedding": vector} for id, vector in rescaled.items()],
    )
    probes = enumerate([base_vectors[1] + 0.1, make_embedding()])
    data.add(
        "candidate_profiles",
        [
            {"profile_id": i, "titre": "x", "top_k": 3, "embedding": v}
            for i, v in probes
        ],
    )

    matched_ids = [
        id for (id,) in ranked(recommending.recommend_semantic(spark, data), "id")
    ]
    assert matched_ids == ["o0001", "o0004", "o0007", "o0000", "o0001", "o0002"]


@pytest.fixture
def graded(data):
    """Add one candidate profile and offers with known cosine similarities to it."""
    cosines = np.array([0.25, 0.38, 0.42, 0.51, 0.58, 0.63, 0.71, 0.33, 0.0, -0.2])
    data.add_points(np.column_stack([cosines, np.sqrt(1 - cosines**2)]))
    return data.add(
        "candidate_profiles",
        [{"profile_id": 1, "titre": "x", "top_k": 1, "embedding": make_embedding(5)}],
    )


@pytest.mark.parametrize(
    ("threshold", "limit", "places", "qualifying"),
    [
        (0.4, 3, [6, 5, 4], 5),
        (0.55, 10, [6, 5, 4], 3),
        (0, 1, [6], 9),
        (0.4, 0, [], 5),
        (0.9, 10, [], 0),
    ],
)
def test_threshold_and_limit(spark, graded, threshold, limit, places, qualifying):
    matches_df = recommending.recommend_above_threshold(
        spark, graded, Rules(similarity=SimilarityRules(threshold, limit))
    )
    assert ranked(matches_df, "id", "qualifying") == [
        (f"o0000{index}", qualifying) for index in places
    ]


def test_skill_overlap_can_outweigh_lower_cosine_similarity(spark, data):
    data.add(
        "offres_emploi",
        [
            make_offer("near", competences=None),
            make_offer("skilled", competences="SQL, go ,Java,Rust"),
        ],
    )
    data.add(
        "offer_vectors",
        [
            {"id": "near", "embedding": make_embedding(4, 3)},
            {"id": "skilled", "embedding": make_embedding(3, 4)},
        ],
    )
    data.add(
        "candidate_profiles",
        [
            {
                "profile_id": 1,
                "competences": "Go, sql, GO, java, c",
                "embedding": make_embedding(1),
            }
        ],
    )
    actual = ranked(
        recommending.recommend_hybrid(spark, data), "id", "cosine", "overlap", "score"
    )
    assert actual == [("skilled", 0.6, 0.75, 0.645), ("near", 0.8, 0.0, 0.56)]


def read_offer_texts(data_dir):
    text_columns = ("titre", "competences", "description")
    return {
        row["id"]: " ".join(row[name] or "" for name in text_columns)
        for row in read_table_rows(data_dir, "offres_emploi")
    }


def test_default_encoder_gives_similar_texts_similar_embeddings(spark, sample):
    embedded = collect_by_key(
        vectors.embed_offers(spark, sample), "id", "text", "embedding"
    )
    assert {id: text for id, (text, _) in embedded.items()} == read_offer_texts(sample)
    by_text = dict(embedded.values())
    assert all(
        by_text[text] == vector and len(vector) == 384
        for text, vector in embedded.values()
    )

    tokenized = [
        (set(re.findall(r"[^\W\d_]+", text.lower())), np.array(by_text[text]))
        for text in sorted(by_text)
    ]
    tokenized = [
        (tokens, vector / np.linalg.norm(vector))
        for tokens, vector in tokenized
        if tokens
    ][:600]
    pairs = np.array(
        [
            (len(a & b) / len(a | b), u @ v)
            for (a, u), (b, v) in combinations(tokenized, 2)
        ]
    )
    assert (
        pairs[pairs[:, 0] >= 0.8, 1].mean() >= pairs[pairs[:, 0] < 0.2, 1].mean() + 0.4
    )


def test_refresh_embedding_store_on_sample_data(spark, sample, out):
    texts = read_offer_texts(sample)
    stored = {row["id"]: row for row in read_table_rows(sample, "offer_vectors")}
    recomputed = collect_by_key(vectors.embed_offers(spark, sample), "id", "embedding")

    def get_expected_outcome(id):
        if id not in texts or id not in stored:
            return ("added", recomputed[id]) if id in texts else ("dropped", None)
        is_current = (
            stored[id]["text_md5"] == md5(texts[id]) and stored[id]["embedding"]
        )
        return (
            ("reused", stored[id]["embedding"])
            if is_current
            else ("rebuilt", recomputed[id])
        )

    first_refresh = collect_by_key(
        vectors.refresh_embedding_store(spark, sample, out), "id", "action", "embedding"
    )
    assert first_refresh == {
        id: get_expected_outcome(id) for id in texts.keys() | stored.keys()
    }
    assert collect_by_key(
        vectors.refresh_embedding_store(spark, sample, out), "id", "action"
    ) == dict.fromkeys(texts, "reused")


def test_refresh_encodes_only_new_offers(spark, data, out):
    def load_model_rejecting_old_texts():
        def encode(texts):
            assert not any("Old" in text for text in texts)
            return [[7.0] * 384 for _ in texts]

        return encode

    data.add("offres_emploi", [make_offer("a", titre="Old")])
    vectors.refresh_embedding_store(spark, data, out, make_word_count_encoder("old"))
    data.add("offres_emploi", [make_offer("b")])
    refreshed = rows(
        vectors.refresh_embedding_store(
            spark, data, out, model_encoder(load_model_rejecting_old_texts)
        )
    )
    outcomes = {row["id"]: (row["action"], row["embedding"][0]) for row in refreshed}
    assert outcomes == {"a": ("reused", 1), "b": ("added", 7)}


@pytest.mark.parametrize(
    "encoder", [make_word_count_encoder("cobol", "baker"), embeddings.hashing_encoder]
)
def test_raw_text_is_ranked_with_the_given_encoder(spark, data, encoder):
    data.add(
        "offres_emploi",
        [
            make_offer(title, titre=title)
            for title in ("Baker", "Cobol wizard", "Pilot")
        ],
    )
    requests = [{"titre": "baker", "profile_text": "I love COBOL"}, {"titre": "baker"}]
    data.add(
        "candidate_profiles",
        [
            {"profile_id": i, "top_k": 1, **request}
            for i, request in enumerate(requests)
        ],
    )
    matches_df = recommending.recommend_with_pretrained_encoder(spark, data, encoder)
    assert ranked(matches_df, "id") == [("Cobol wizard",), ("Baker",)]


def test_sentence_encoder_loads_model_by_name_and_does_not_truncate(monkeypatch):
    stub_model = SimpleNamespace(
        encode=lambda texts: [
            [text.startswith("a"), text.startswith("b")] for text in texts
        ]
    )
    stub_package = SimpleNamespace(
        SentenceTransformer={"all-MiniLM-L6-v2": stub_model}.get
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_package)
    monkeypatch.setattr(
        embeddings, "model_encoder", lambda load_model, name: load_model()
    )
    encoded = embeddings.sentence_encoder()(["a " * 100 + "b " * 25, "", "b"])
    assert np.array(encoded).tolist() == [[0.8, 0.2], [0, 0], [0, 1]]


@pytest.mark.skipif(
    find_spec("sentence_transformers") is not None,
    reason="the sentence model is installed",
)
def test_missing_sentence_model_reports_fallback_encoder_or_raises(spark, data):
    data.add("offres_emploi", [make_offer("a")]).add(
        "candidate_profiles", [{"profile_id": 1, "titre": "data"}]
    )
    assert ranked(
        recommending.recommend_with_pretrained_encoder(spark, data), "id", "encoder"
    ) == [("a", "default")]
    with pytest.raises(ModuleNotFoundError):
        recommending.recommend_with_pretrained_encoder(spark, data, fallback=None)


def test_thousands_of_distinct_profiles_are_scored_exactly_within_128_mib():
    rng = np.random.default_rng(0)
    term_lists = [
        [f"w{number}." for number in row]
        for row in rng.zipf(1.2, (2 * CHUNK_ROWS, 60)) % 50_000
    ]
    weights = rng.random((2 * CHUNK_ROWS, 60)).tolist()
    batch = pa.record_batch(
        {
            "terms": term_lists,
            "weights": weights,
            "text": list(map("".join, term_lists)),
        }
    )
    probes = batch[:CHUNK_ROWS]
    offers = batch[CHUNK_ROWS:]

    def compute_weighted_overlap(probe, row):
        pairs = product(
            zip(term_lists[probe], weights[probe]), zip(term_lists[row], weights[row])
        )
        return sum(x * y for (a, x), (b, y) in pairs if a == b)

    def count_matching_terms(probe, row):
        return sum(term in term_lists[row] for term in term_lists[probe])

    signals = {
        shared_terms("terms", "weights", "weights"): compute_weighted_overlap,
        substring_matches("terms", "text"): count_matching_terms,
    }
    for signal, reference_fn in signals.items():
        tracemalloc.start()
        scores = signal(probes, offers)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 128 << 20
        for probe, row in rng.integers(CHUNK_ROWS, size=(300, 2)):
            assert scores[probe, row] == pytest.approx(
                reference_fn(probe, CHUNK_ROWS + row)
            )


def test_substring_matches_can_overlap_but_not_span_rows():
    row_indices, pattern_indices = NeedleFinder(
        pa.array(["ab", "b", "😀a", "ba"])
    ).occurrences(pa.array(["😀a", "", "bab", "a"]))
    assert list(zip(row_indices, pattern_indices)) == [(0, 2), (2, 0), (2, 1), (2, 3)]
