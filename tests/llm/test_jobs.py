"""Tests for the corpus jobs, run against the sample tables."""

import functools
import hashlib
import math
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from offerlake.llm import jobs, jobs_sql
from offerlake.llm.tokenizing import tokenizer_path
from offerlake.llm.url_filter import SEED_WORDS, segment
from offerlake.sources.catalog import table_path
from tests.llm.corpus import split_words
from tests.llm.test_secret_scan import reference_pattern_spans
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, collect_by_key, rows, read_table_rows

SQL_BY_JOB = {
    jobs.embedding_neighbours: jobs_sql.NEAREST_VECTORS_SQL,
    jobs.duplicate_documents: jobs_sql.DOCUMENT_CLUSTERS_SQL,
    jobs.duplicate_embeddings: jobs_sql.VECTOR_CLUSTERS_SQL,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_HITS_SQL,
    jobs.conversation_prefixes: jobs_sql.CONVERSATION_PREFIXES_SQL,
    jobs.filter_interactions: jobs_sql.FILTER_STEPS_SQL,
}


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark", "conversations", "labels"):
            conn.read_parquet(table_path(sample, name)).create_view(name)
        expected = conn.sql(SQL_BY_JOB[job])
        assert_same_rows(
            job(spark, sample),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample, texts):
    actual = rows(jobs.language_model_scores(spark, sample))
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert {row["doc_id"]: not row["held_out"] for row in actual} == {
        doc_id: doc_id in train_ids for doc_id in texts
    }
    assert {row["train_tokens"] for row in actual} == {
        sum(len(split_words(texts[doc_id])) + 1 for doc_id in train_ids)
    }
    assert (
        np.mean(
            [row["base_score"] < row["score"] < 0 for row in actual if row["held_out"]]
        )
        > 0.9
    )


def test_source_mix_meets_targets_within_tolerance(spark, sample, texts):
    actual = rows(jobs.source_mix(spark, sample))
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in actual} == {
        i: len(split_words(text)) for i, text in texts.items()
    }
    for row in actual:
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        sampled_words[row["source_size"], row["target"]] += row["taken"]
    assert list(sampled_words.values()) == pytest.approx(
        [target for _, target in sampled_words], rel=0.03
    )


def test_token_counts_and_packed_pieces_match_tokenizer(spark, sample, texts):
    token_ids = dict(
        zip(
            texts,
            reference_token_ids(
                tokenizer_path(jobs.TOKENIZER_FILE), list(texts.values())
            ),
        )
    )
    counts = collect_by_key(
        jobs.document_token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        doc_id: (len(tokens), len(tokens) > 2048)
        for doc_id, tokens in token_ids.items()
    }
    sequence_lengths = Counter()
    for piece in rows(jobs.packed_pieces(spark, sample)):
        tokens = [*token_ids[piece["doc_id"]], 2][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(tokens, "<u4"))
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sequence_lengths.total()
        == sum(len(tokens) + 1 for tokens in token_ids.values())
        > 0.97 * 4096 * len(sequence_lengths)
    )


def test_url_verdicts_match_reference_segmentation_and_naive_bayes(spark, sample):
    actual = rows(jobs.url_verdicts(spark, sample))
    pages = read_table_rows(sample, "pages")
    counts = Counter(
        word
        for page in pages
        for word in regex.findall(r"[\p{L}\p{M}]+", (page["html"] or "").lower())
    )
    total = max(counts.total(), 1e6)
    counts.update(dict.fromkeys(SEED_WORDS, total * 1e-5))
    costs = {word: -math.log(count / total) for word, count in counts.items()}
    cached_segment = functools.cache(
        functools.partial(segment, costs=costs, unknown_cost=max(costs.values()))
    )

    def tokenize(text: str) -> list[str]:
        runs = regex.findall(r"[\p{L}\p{M}]+|\p{N}+", text.lower())
        return [
            word
            for run in runs
            for word in ([run] if run.isdigit() else cached_segment(run))
        ]

    tokens = [
        tokenize(row["host"]) + [f"/{word}" for word in tokenize(row["path"])]
        for row in actual
    ]
    is_bad = [not set(SEED_WORDS).isdisjoint(tokenize(row["host"])) for row in actual]
    counts_by_label = {
        label: Counter(
            t
            for url_tokens, bad in zip(tokens, is_bad)
            if bad == label
            for t in url_tokens
        )
        for label in (True, False)
    }
    bad_total, good_total = (
        counts_by_label[label].total() + 20 for label in (True, False)
    )

    def log_likelihood_ratio(token: str) -> float:
        priors = (
            (20 / len(SEED_WORDS), 0)
            if token in SEED_WORDS
            else (0, 20 * counts[token] / total)
        )
        p_bad = (counts_by_label[True][token] + priors[0]) / bad_total
        p_good = (counts_by_label[False][token] + priors[1]) / good_total
        return math.log(
            (p_bad + 0.1 / (bad_total + good_total))
            / (p_good + 0.1 / (bad_total + good_total))
        )

    prior_log_odds = math.log((is_bad.count(True) + 1) / (is_bad.count(False) + 1))
    assert len(actual) == len(pages)
    assert [row["log_odds"] for row in actual] == pytest.approx(
        [
            prior_log_odds + sum(map(log_likelihood_ratio, url_tokens))
            for url_tokens in tokens
        ]
    )
    assert all(
        row["rule"] or (row["verdict"] == "block") == bad
        for row, bad in zip(actual, is_bad)
    )


@pytest.mark.parametrize("tables, least_recall", [("sf0.01", 0.5), ("sf0.1", 0.85)])
def test_toxicity_classifier_is_accurate_on_held_out_documents(
    spark, sample, tables, least_recall
):
    sf_dir = str(Path(sample).with_name(tables))
    actual = collect_by_key(
        jobs.toxicity_scores(spark, sf_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _) in actual.items()
    )
    labels = [
        row for row in read_table_rows(sf_dir, "labels") if actual[row["doc_id"]][0]
    ]
    assert np.mean([actual[row["doc_id"]][1] == row["toxic"] for row in labels]) >= 0.95
    predictions_by_label = {
        label: [actual[row["doc_id"]][1] for row in labels if row["toxic"] == label]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= least_recall
    )


def test_secret_digests_match_reference_regex_search(spark, sample, texts):
    actual = collect_by_key(
        jobs.secret_findings(spark, sample),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    for doc_id, text in texts.items():
        spans = reference_pattern_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert actual[doc_id] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.duplicate_documents,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.benchmark_contamination,
        jobs.filter_interactions,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, sample, tmp_path, job):
    for name in ("documents", "labels", "pages", "benchmark"):
        pq.write_table(
            pq.read_schema(table_path(sample, name)).empty_table(),
            table_path(tmp_path, name),
        )
    assert job(spark, str(tmp_path)).collect() == []
