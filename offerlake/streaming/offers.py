"""Streaming jobs that update the offer table and candidate recommendations as files and vectors arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import loading
from offerlake.operators.keyed import top_per_key
from offerlake.operators.matching import by_vectors
from offerlake.operators.matching.profiles import MAX_TOP_K
from offerlake.plans import inputs
from offerlake.plans.loading import OfferTable
from offerlake.runtime import resolve_output_folder
from offerlake.schema import STORED_FIELDS
from offerlake.sources.catalog import stream_table
from offerlake.sources.files import ensure_file_bytes, stream_offer_files
from offerlake.sources.tables import AppendTable, SnapshotTable, VersionedFolder
from offerlake.streaming.runner import run_available_now

RECOMMENDATION_SCHEMA = "profile_id long, rank int, id string, score double"


def stream_load_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load offer files, keeping the first record to arrive for each id, and return the offer table.

    All micro-batches of a call are staged and inserted together, so batch boundaries don't affect which record is kept.
    Ids are deduplicated against the table itself, so they never expire and replays are idempotent. A file is
    reread only if its size or modification time has changed, for example because it was read while partially written.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = OfferTable(spark, data_dir, out_dir)
    commit_log = VersionedFolder(spark, f"{out_dir}/arrivals/loads")
    staging_table = AppendTable(
        spark, f"{out_dir}/arrivals/after-{commit_log.last_number()}"
    )

    def stage_batch(files_df: DataFrame, _: int) -> None:
        staging_table.append(
            loading.parse_local_records(ensure_file_bytes(files_df)).filter(
                loading.is_loadable()
            )
        )

    file_stream = stream_offer_files(
        spark, data_dir, f"{out_dir}/arrivals/files", files_per_batch
    )
    run_available_now(
        file_stream.writeStream.foreachBatch(stage_batch), out_dir, "load_offers"
    )
    if staging_table.exists():
        table.insert_new(staging_table.read(), loading.ARRIVAL_ORDER)
        commit_log.commit(commit_log.next_version())
    return table.read().select(*STORED_FIELDS, "origin", "file_path")


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each candidate's top-k offers as new offer vectors arrive.

    Only the new vectors are scored. Their top matches are merged with the stored recommendations and re-ranked.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = SnapshotTable(spark, f"{out_dir}/recommendations")
    profiles_df = inputs.load_valid_profiles(spark, data_dir)
    offers_df = inputs.load_stored_offers(spark, data_dir, out_dir)

    def update_recommendations(vectors_df: DataFrame, _: int) -> None:
        matches_df = by_vectors.match_by_cosine(
            profiles_df, by_vectors.with_vectors(offers_df, vectors_df)
        )
        if table.exists():
            # Deduplicate because offers from a replayed batch may already be stored.
            merged_df = matches_df.unionByName(table.read()).dropDuplicates(
                ["profile_id", "id"]
            )
            matches_df = top_per_key(
                merged_df, ["profile_id"], [F.desc("score"), "id"], MAX_TOP_K
            ).filter("rank <= top_k")
        table.replace(matches_df)

    vector_stream = stream_table(spark, data_dir, "offer_vectors", files_per_batch)
    run_available_now(
        vector_stream.writeStream.foreachBatch(update_recommendations),
        out_dir,
        "recommendations",
    )
    recommendations_df = (
        table.read()
        if table.exists()
        else spark.createDataFrame([], RECOMMENDATION_SCHEMA)
    )
    return recommendations_df.select("profile_id", "rank", "id", "score")
