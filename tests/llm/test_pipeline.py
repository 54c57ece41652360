import random
from collections import Counter

import pytest

import corpus_pipeline
from offerlake.sources.catalog import table_path
from offerlake.sources.tables import SnapshotTable
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, with_conflicting_columns
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_document
from tests.support import rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture
def run(spark, data, out):
    """Return a function that runs the pipeline on the given rows and collects each stage's output."""

    def run_pipeline(documents: list[tuple], labels: list[tuple]) -> list[list[dict]]:
        docs = with_conflicting_columns(
            frame(spark, documents, CORPUS_SCHEMA),
            "score",
            "kept",
            "secrets",
            "shard",
            "rest",
        )
        docs.write.parquet(table_path(data, "documents"))
        frame(spark, labels, LABEL_SCHEMA).write.parquet(table_path(data, "labels"))
        final_df = corpus_pipeline.run(spark, data, out)
        stage_dfs = [
            SnapshotTable(spark, f"{out}/{name}").read() for name in STAGE_NAMES[:-1]
        ]
        assert all(df.dtypes == docs.dtypes for df in stage_dfs)
        return [*map(rows, stage_dfs), rows(final_df)]

    return run_pipeline


def test_each_stage_processes_previous_stage_output(run):
    rng = random.Random(0)
    texts = [
        generate_document(rng, toxic=doc_id % 4 == 0, sentences=15)
        for doc_id in range(300)
    ]
    # The password is a fake test value.
    texts += [
        texts[1],
        texts[2] + " more",
        "my password = hunter2222 is safe",
        *EDGE_CASE_TEXTS,
        generate_document(rng, False, 3000),
    ]
    documents = [
        (i, text, None, ["a", "b", None][i % 3], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    documents += [documents[3], (None, "a text without an id", "en", "a", None)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    non_toxic, deduplicated, redacted, mixed, pieces = run(documents, labels)

    expected_non_toxic = Counter(row[0] for row in documents) - Counter(
        range(0, 300, 4)
    )
    assert Counter(row["doc_id"] for row in non_toxic) == expected_non_toxic
    assert Counter(
        row["doc_id"] for row in deduplicated
    ) == expected_non_toxic - Counter([3, 300, 301])
    redacted_by_id = {row["doc_id"]: row for row in redacted}
    changed_ids = {
        row["doc_id"]
        for row in deduplicated
        if row["text"] != redacted_by_id[row["doc_id"]]["text"]
    }
    assert changed_ids == {302} and (
        redacted_by_id[302]["text"],
        redacted_by_id[302]["n_chars"],
    ) == ("my [REDACTED] is safe", 21)
    assert all(row == redacted_by_id[row["doc_id"]] for row in mixed)
    copies = Counter(row["doc_id"] for row in mixed)
    assert 1 < max(copies.values()) <= 3 and len(copies) < len(redacted_by_id)
    assert Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0) == copies


def test_all_stages_handle_empty_input(run):
    assert run([], []) == [[]] * len(STAGE_NAMES)


def test_rerun_skips_completed_stages_until_input_changes(
    spark, data, out, monkeypatch
):
    calls = []

    def make_stage(name: str):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise InterruptedError
            return corpus_pipeline.remove_secrets(spark, docs, sf_dir)

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    frame(spark, [], LABEL_SCHEMA).write.parquet(table_path(data, "labels"))
    frame(spark, [(1, "a text")]).write.parquet(table_path(data, "documents"))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data, out)
    assert corpus_pipeline.run(spark, data, out).collect() == [(1, "a text")]
    assert calls == ["first", "second", "second"]
    frame(spark, [(2, "more")]).write.mode("append").parquet(
        table_path(data, "documents")
    )
    assert corpus_pipeline.run(spark, data, out).count() == 2
