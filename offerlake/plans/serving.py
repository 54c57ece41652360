"""Build daily job recommendations for each candidate from stored job board responses.

Each matcher's match lists are stored under ``lists/<matcher>``, with metadata tracking which offers were processed.
A request that already existed on the previous day is scored incrementally, against new offers only.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import utc_date
from offerlake.operators.keyed import Lookup, union_by_name
from offerlake.operators.learning.embeddings import (
    EXTERNAL_ENCODER_NAME,
    Encoder,
    term_count_encoder,
)
from offerlake.operators.matching import alerts, standing
from offerlake.operators.matching.by_rules import (
    OFFER_DETAILS,
    PREFERENCE_FIELDS,
    match_by_rules,
)
from offerlake.operators.matching.by_text import TIE_DIGITS
from offerlake.operators.matching.by_vectors import match_by_cosine, with_vectors
from offerlake.operators.matching.profiles import validate
from offerlake.operators.matching.standing import PreviousMatches, Matcher
from offerlake.operators.sieve import apply_bloom_filter
from offerlake.plans import inputs
from offerlake.plans.daily import daily_run
from offerlake.plans.recommending import quarantine_invalid_profiles
from offerlake.plans.reporting import MART_LOAD_DATES, iter_pending_loads
from offerlake.plans.vectors import refresh_embedding_store, get_vector_table
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import run_in_parallel, measure, resolve_output_folder
from offerlake.schema import add_missing_fields
from offerlake.sources import lake
from offerlake.sources.tables import AppendTable, SnapshotTable

DETAIL_COLUMNS = (*OFFER_DETAILS, "source")
REQUEST_COLUMNS = ("request", "floor")


class _SearchPlan(NamedTuple):
    """Arguments for :func:`~offerlake.operators.matching.standing.refresh_match_lists`.

    ``covers`` records the input versions that the resulting match lists reflect.
    """

    requests: DataFrame
    match_all: Matcher
    carried: PreviousMatches | None
    covers: dict[str, Any]


def daily_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
    profiles: DataFrame | None = None,
    encoder: Encoder = term_count_encoder,
    rebuild: bool = True,
) -> DataFrame:
    """Run the daily job, refresh the vector store, and return each matcher's results for every valid profile.

    The 'rules' matcher ranks the silver rows written by the daily job; 'semantic' ranks its offer table using the
    stored vectors. ``is_new`` flags offers that were not in the initial offer table. ``profiles`` defaults to the
    profiles in ``data_dir``. If ``rebuild`` is false, the existing data in ``out_dir`` is used and no table is written.

    Results always equal those of a full search over all offers. A full search only runs for new or updated profiles,
    for profiles with a match from a re-ingested date, and after stored vectors have been replaced.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if rebuild:
        daily_run(spark, data_dir, out_dir, rules, run_dates)
        refresh_embedding_store(spark, out_dir, out_dir, encoder, rebuild=True)
    offers = AppendTable(spark, f"{out_dir}/offres_emploi")
    initial_offers = (
        offers.read().filter(F.col("origin") == "stored").select("id", "origin")
    )
    valid_profiles = quarantine_invalid_profiles(
        (
            inputs.load_profiles_with_status(spark, data_dir)
            if profiles is None
            else validate(profiles)
        ),
        out_dir,
    )
    planners = {
        "rules": partial(_plan_rule_search, valid_profiles, out_dir, rules),
        "semantic": partial(
            _plan_semantic_search, valid_profiles, out_dir, offers, encoder
        ),
    }

    def run_matcher(matcher_name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{out_dir}/lists/{matcher_name}")
        plan = planners[matcher_name](table)
        match_lists = standing.refresh_match_lists(
            plan.requests, plan.match_all, plan.carried
        )
        if rebuild:
            table.replace(match_lists, **plan.covers)
            match_lists = table.read()
        ranked_matches = standing.explode_match_lists(plan.requests, match_lists)
        return ranked_matches.select(
            "profile_id",
            F.lit(matcher_name).alias("matcher"),
            "rank",
            *DETAIL_COLUMNS,
            "score",
        )

    matches = measure(
        union_by_name(
            run_in_parallel(spark, *[partial(run_matcher, name) for name in planners])
        )
    )
    matched_initial_offers = apply_bloom_filter(initial_offers, matches, "id").join(
        matches.frame.select("id").distinct(), "id", "left_semi"
    )
    matches_with_origin = Lookup(matched_initial_offers, ["id"]).attach(
        matches.frame, ["profile_id"]
    )
    return matches_with_origin.select(
        *matches.frame.columns, F.isnull("origin").alias("is_new")
    )


def offer_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
    load_dates: Sequence[date] = MART_LOAD_DATES,
    encoder: Encoder = term_count_encoder,
) -> DataFrame:
    """Refresh recommendations up to each load date and append alerts for offers not yet sent to each candidate.

    Alerts are deduplicated per candidate and offer, across matchers and collection runs. Returns the full alert
    history with each alert's ``alerted_on`` date. The last load processes all remaining runs and is the only one
    repeated on a rerun, which adds no alerts unless the match lists have changed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = AppendTable(spark, f"{out_dir}/alerts")
    available_run_dates = lake.get_run_dates(
        inputs.load_pages(spark, data_dir, run_dates)
    )
    completed_load_dates = [
        day for day in load_dates if str(day) <= table.notes().get("alerted_on", "")
    ]
    for load_date, batch_run_dates in iter_pending_loads(
        available_run_dates, load_dates, completed_load_dates
    ):
        matches = daily_recommendations(
            spark, data_dir, out_dir, rules, batch_run_dates, encoder=encoder
        )
        new_alerts = alerts.filter_unsent_matches(
            matches.drop("score", "is_new"), table.read() if table.exists() else None
        )
        table.append(
            new_alerts.select(F.lit(load_date).alias("alerted_on"), "*"),
            alerted_on=str(load_date),
        )
    return table.read().drop(alerts.ALERT_KEY)


def _plan_rule_search(
    profiles: DataFrame, out_dir: str, rules: Rules, lists: SnapshotTable
) -> _SearchPlan:
    """Plan the rule-based search, incrementally where possible.

    Silver is updated by whole date partitions, so stored match lists only need to process new partition versions.
    """
    spark = profiles.sparkSession
    detail_columns = (*DETAIL_COLUMNS, "_processed_at")

    def match(offers: DataFrame, requests: DataFrame) -> DataFrame:
        matches = match_by_rules(
            requests,
            add_missing_fields(offers, detail_columns),
            detail_columns,
            REQUEST_COLUMNS,
        )
        return standing.to_match_entries(matches, ("record_id", *detail_columns))

    def match_all(requests: DataFrame) -> DataFrame:
        return match(inputs.load_silver_with_record_id(spark, out_dir, rules), requests)

    silver, processed_versions, current_versions, previous_matches = (
        inputs.find_silver_table(spark, out_dir),
        lists.notes().get("editions"),
        {},
        None,
    )
    if silver and silver.is_kept_by_day():
        current_versions = {
            str(day): version for day, version in silver.editions().items()
        }
    if processed_versions and processed_versions.keys() <= current_versions.keys():
        changed_dates = [
            date.fromisoformat(day)
            for day, _ in current_versions.items() - processed_versions.items()
        ]
        reusable_lists = standing.drop_stale_lists(
            lists.read(),
            lambda entry: utc_date(entry["_processed_at"]).isin(changed_dates),
        )
        previous_matches = PreviousMatches(
            reusable_lists,
            (
                partial(match, inputs.with_record_id(silver.read_days(changed_dates)))
                if changed_dates
                else None
            ),
        )
    return _SearchPlan(
        standing.build_requests(profiles, PREFERENCE_FIELDS),
        match_all,
        previous_matches,
        {"editions": current_versions},
    )


def _plan_semantic_search(
    profiles: DataFrame,
    out_dir: str,
    offers: AppendTable,
    encoder: Encoder,
    lists: SnapshotTable,
) -> _SearchPlan:
    """Plan the semantic search, incrementally where possible.

    Offers are immutable, so stored match lists are reusable as long as the only changes to the vector store
    are appends from the same encoder.
    """
    store = get_vector_table(profiles.sparkSession, out_dir)
    previous_state = lists.notes()
    encoders = sorted({name for name, _ in store.tallies()})
    current_state = {
        "encoders": encoders,
        "vectors": store.last_name(),
        "offers": offers.last_name(),
    }

    def match(
        offers_df: DataFrame, vectors: DataFrame, requests: DataFrame
    ) -> DataFrame:
        queries = inputs.embed_requests_for_store(vectors, requests, encoder)
        matches = match_by_cosine(
            queries,
            with_vectors(offers_df, vectors),
            DETAIL_COLUMNS[1:],
            REQUEST_COLUMNS,
            TIE_DIGITS,
        )
        return standing.to_match_entries(matches, DETAIL_COLUMNS)

    def match_all(requests: DataFrame) -> DataFrame:
        return match(
            offers.read(), inputs.load_vector_store(store.spark, out_dir), requests
        )

    increments = (
        offers.added_since(previous_state.get("offers")),
        store.written_since(previous_state.get("vectors")),
    )
    previous_matches = None
    if previous_state.get("encoders") == encoders and all(
        df is not None for df in increments
    ):
        previous_matches = PreviousMatches(
            lists.read(),
            (
                None
                if previous_state["vectors"] == current_state["vectors"]
                else partial(match, *increments)
            ),
        )
    query_column = (
        "embedding"
        if encoders == [EXTERNAL_ENCODER_NAME] and "embedding" in profiles.columns
        else "query_text"
    )
    return _SearchPlan(
        standing.build_requests(profiles, [query_column]),
        match_all,
        previous_matches,
        current_state,
    )
