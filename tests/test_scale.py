"""Tests for large-input code paths, query plans and the accuracy of approximate aggregates."""

import random
import re
from collections import defaultdict
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from offerlake.operators.components import connected_components
from offerlake.operators.duplicates import merge_by_priority
from offerlake.operators.keyed import Lookup, with_row_numbers
from offerlake.operators.search.arrays import CHUNK_ROWS
from offerlake.operators.search.ranking import Ranking
from offerlake.operators.search.signals import shared_terms
from offerlake.operators.silver import bronze_to_silver
from offerlake.plans import (
    cleaning,
    gold,
    inputs,
    profiling,
    recommending,
    standardizing,
    vectors,
)
from offerlake.plans.silver_sql import SILVER_OFFERS
from offerlake.rules import DEFAULT_RULES
from offerlake.runtime import (
    BROADCAST_BYTES,
    TASK_EDGES,
    TILE_ROWS,
    as_table,
    resolve_output_folder,
    get_scratch_folder,
    get_shared_folder,
)
from offerlake.sources.catalog import SCHEMAS, read_table
from tests.support import (
    NOT_SPECIFIED,
    DataFolder,
    assert_same_rows,
    collect_by_key,
    make_bronze_record,
    rows,
    read_table_rows,
)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_silver_plan_has_no_shuffle_or_python_udf(spark, sample, capsys):
    plan = get_query_plan(
        bronze_to_silver(read_table(spark, sample, "bronze_offers"), ["SQL"]), capsys
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_gold_scan_prunes_unused_columns(spark, sample, capsys):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_query_plan(gold.gold_regional_distribution(spark, sample), capsys),
    )
    assert set(re.findall(r"(\w+)#", columns)) == {
        "titre",
        "ville",
        "code_postal",
        "description",
        "url",
    }


def test_skill_demand_searches_each_description_once(spark, sample, capsys):
    assert (
        get_query_plan(gold.gold_skill_demand(spark, sample), capsys).count(
            "array_intersect"
        )
        == 1
    )


def test_run_date_filter_is_pushed_down(spark, sample, capsys):
    plan = get_query_plan(inputs.load_pages(spark, sample, [date(2026, 4, 2)]), capsys)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(run_at", plan)


def test_ranking_applies_limit_before_shuffle_and_avoids_cross_join(
    spark, sample, capsys
):
    plan = get_query_plan(recommending.recommend_hybrid(spark, sample), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        profiling.geocode_offers,
        recommending.recommend_by_rules,
        recommending.recommend_by_text,
        recommending.recommend_hybrid,
        recommending.recommend_above_threshold,
        recommending.evaluate_semantic_matches,
        vectors.similarity_stats,
    ],
    ids=lambda job: job.__name__,
)
def test_results_match_with_broadcast_disabled(spark, sample, setting, job):
    expected = rows(job(spark, sample))
    setting(BROADCAST_BYTES.key, 0)
    setting(TILE_ROWS.key, 100)
    assert_same_rows(job(spark, sample), expected)


def test_large_lookup_spreads_skewed_key_across_partitions(spark, setting):
    setting(BROADCAST_BYTES.key, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup(lookup_df, ["key"]).attach(facts_df, ["id"])
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 6000
    )


def test_checkpoint_dir_is_used_as_shared_folder_and_required_on_clusters():
    def make_mock_session(master, settings):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf=settings)

    configured_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_mock_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_mock_session(master, {}))


def test_intermediate_tables_use_per_application_scratch_folder_separate_from_output(
    spark,
):
    files = as_table(spark.range(3)).inputFiles()
    scratch_folder = get_scratch_folder(spark)
    assert scratch_folder.startswith(
        get_shared_folder(spark)
    ) and scratch_folder.endswith(spark.sparkContext.applicationId)
    assert {Path(file).parents[1].name for file in files} == {Path(scratch_folder).name}
    assert not resolve_output_folder(spark, None).startswith(
        scratch_folder.rpartition("/")[0]
    )


def test_large_vocabulary_extracts_same_skills_via_join_or_list(spark, data, setting):
    terms = [
        {"term_id": term_id, "term_list": "hard_skills", "term": f"Skill{term_id}"}
        for term_id in range(50_001)
    ]
    data.add("skill_terms", terms).add(
        "bronze_offers",
        [make_bronze_record(1, description="skill50000, skill7 skill50001")],
    )
    for broadcast_bytes, expect_list in [
        (BROADCAST_BYTES.default, False),
        (64 << 20, True),
    ]:
        setting(BROADCAST_BYTES.key, broadcast_bytes)
        assert (
            isinstance(inputs.skills(spark, data, DEFAULT_RULES), list) == expect_list
        )
        assert cleaning.extract_skills(spark, data).collect() == [
            (1, ["Skill7", "Skill50000"])
        ]


def test_row_numbers_are_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    actual = collect_by_key(
        with_row_numbers(spark.range(0, 3000, 3), [F.desc("id")], "n", start=1),
        "id",
        "n",
    )
    assert actual == {value: 1000 - value // 3 for value in range(0, 3000, 3)}


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_ranking_is_independent_of_row_order_within_partition(spark, order):
    rng = random.Random(9)
    term_sets = [sorted(rng.sample(range(40), 6)) for _ in range(3 * CHUNK_ROWS)]
    corpus_df = spark.createDataFrame(
        enumerate(term_sets), "id long, members array<int>"
    )
    probes_df = corpus_df.filter("id < 30").withColumnRenamed("id", "probe")
    ranking = Ranking(
        {"shared": shared_terms("members")}, ("probe",), ("id",), limit=20, min_score=1
    )
    ranked_df = ranking.over_all(
        probes_df, corpus_df.repartition(1).sortWithinPartitions(F.expr(order))
    )

    def get_top_matches(probe):
        return sorted(
            range(len(term_sets)),
            key=lambda row_id: -len({*term_sets[row_id]} & {*term_sets[probe]}),
        )[:20]

    expected = [
        (probe, rank, row_id)
        for probe in range(30)
        for rank, row_id in enumerate(get_top_matches(probe), 1)
    ]
    assert sorted(ranked_df.select("probe", "rank", "id").collect()) == expected


def find_connected_components(edges):
    """Return the connected components of an undirected graph as a set of frozensets."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    components, unvisited = set(), set(neighbors)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - component
            component = component | frontier
        unvisited -= component
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("task_edges", [TASK_EDGES.default, 20])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, setting, task_edges
):
    setting(TASK_EDGES.key, task_edges)
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(1500)] + [(2000, i) for i in range(2001, 3000)]
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(600)]
    nodes_by_component = defaultdict(set)
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in collect_by_key(labels_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def check_linked_jobs(spark, data_dir):
    records = {
        row["record_id"]: row for row in read_table_rows(data_dir, "bronze_offers")
    }
    edges = [(record_id, record_id) for record_id in records]
    for record_id, row in records.items():
        for key_columns in (["id"], ["titre", "entreprise", "ville"], ["titre", "url"]):
            if all(
                (row[name] or "").strip() not in ("", NOT_SPECIFIED, "N/A", "nan")
                for name in key_columns
            ):
                edges.append((record_id, tuple(row[name] for name in key_columns)))
    expected = {}
    for component in find_connected_components(edges):
        record_ids = records.keys() & component
        expected |= dict.fromkeys(
            record_ids,
            (
                min(record_ids),
                len(record_ids),
                len({records[record_id]["board"] for record_id in record_ids}),
            ),
        )
    linked_df = standardizing.link_duplicate_offers(spark, data_dir)
    assert collect_by_key(linked_df, *linked_df.columns) == expected


def test_duplicate_linking_matches_reference_on_sample(spark, sample):
    check_linked_jobs(spark, sample)


def test_duplicate_linking_is_transitive_and_ignores_placeholders(spark, data, setting):
    setting(BROADCAST_BYTES.key, 0)
    setting(TASK_EDGES.key, 60)
    chained_records = [
        make_bronze_record(i, id=f"c{i // 2}", entreprise=f"e{(i + 1) // 2}", url=None)
        for i in range(200)
    ]
    hot_key_records = [
        make_bronze_record(i, id="hot", entreprise=NOT_SPECIFIED, board=f"b{i % 3}")
        for i in range(200, 300)
    ]
    placeholder_records = [
        make_bronze_record(i, id=offer_id, titre=" N/A ")
        for i, offer_id in enumerate([None, None, "", "", "nan", "nan"], 300)
    ]
    check_linked_jobs(
        spark,
        data.add(
            "bronze_offers", chained_records + hot_key_records + placeholder_records
        ),
    )


def test_merge_by_priority_accepts_different_schemas(spark):
    board_a_df = spark.createDataFrame(
        [(2, "a", "x", "")], "record_id long, board string, id string, titre string"
    )
    board_b_rows = [(1, "b", "x", "u"), (3, "b", None, "v"), (4, "b", "", "w")]
    board_b_df = spark.createDataFrame(
        board_b_rows, "record_id long, board string, id string, url string"
    )
    merged_df = merge_by_priority(
        [board_a_df, board_b_df], ["a", "absent", "b"], ["id", "titre", "url"]
    )
    assert collect_by_key(merged_df, "record_id", "id", "titre", "url") == {
        2: ("x", NOT_SPECIFIED, NOT_SPECIFIED),
        3: (NOT_SPECIFIED, NOT_SPECIFIED, "v"),
    }


def test_approx_distinct_counts_are_within_tolerance(spark, sample, duck):
    exact_counts = duck.execute(
        "SELECT coalesce(board, '*'), count(*), count(DISTINCT id), count(DISTINCT entreprise), count(DISTINCT ville)"
        " FROM bronze_offers GROUP BY ROLLUP (board)"
    ).fetchall()
    estimates_df = profiling.approx_distinct_counts(spark, sample)
    actual = collect_by_key(
        estimates_df, "board", "scope", "records", "offers", "employers", "cities"
    )
    assert actual == {
        board: (
            "all" if board == "*" else "board",
            record_count,
            *[pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts],
        )
        for board, record_count, *distinct_counts in exact_counts
    }


def test_approx_salary_quartiles_are_within_rank_tolerance(spark, sample, duck):
    groups = duck.execute(
        f"SELECT contrat_normalized, region, list(salaire_min ORDER BY salaire_min) FROM ({SILVER_OFFERS})"
        " WHERE salaire_min IS NOT NULL AND contrat_normalized IS NOT NULL AND region IS NOT NULL GROUP BY ALL"
    ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in gold.approx_salary_quartiles(spark, sample).collect()
    }
    assert len(actual) == len(groups)
    for *key, salaries in groups:
        count, *quartiles = actual[tuple(key)]
        assert count == len(salaries)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in [
                s
                for rank, s in enumerate(salaries, 1)
                if abs(rank - quantile * count) <= 0.01 * count + 1
            ]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        folder.add(name, [])
    return folder
