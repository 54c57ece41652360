"""Collect offers from the boards' stored API responses."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlake.boards import builtin
from offerlake.boards.declaration import Board
from offerlake.boards.partner import PARTNER
from offerlake.functions import json_values
from offerlake.operators import collection
from offerlake.plans import inputs
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.schema import OFFER_FIELDS
from offerlake.sources.catalog import read_deduplicated
from offerlake.sources.exports import get_run_stamps, write_run_snapshots

log = logging.getLogger(__name__)

KNOWN_BOARDS = (*builtin.BOARDS, PARTNER)


def explode_pages(
    spark: SparkSession, data_dir: str, boards: Sequence[Board] = KNOWN_BOARDS
) -> DataFrame:
    """Explode stored pages into one JSON string per posting. Failed and unreadable pages are counted and skipped."""
    observation = Observation()
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("read", "failed", "unreadable")
    ]
    parsed_df = collection.parse_pages(
        read_deduplicated(spark, data_dir, "board_pages"), boards
    )
    postings_df = collection.explode_postings(
        parsed_df.observe(observation, *outcome_counts)
    )
    postings_df = checkpoint(
        postings_df.withColumn("posting", json_values.dump("posting"))
    )
    log.info("Pages: %s", observation.get)
    return postings_df


def audit_pages(
    spark: SparkSession, data_dir: str, boards: Sequence[Board] = KNOWN_BOARDS
) -> DataFrame:
    """Count failed and unreadable pages per run and board, to help diagnose low volumes."""
    return collection.summarize_page_health(
        read_deduplicated(spark, data_dir, "board_pages"), boards
    )


def screen_postings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    boards: Sequence[Board] = KNOWN_BOARDS,
) -> DataFrame:
    """Return each posting's screening result: off topic, too short, spam, not technical, or kept."""
    screened_df = collection.screen(
        read_deduplicated(spark, data_dir, "board_pages"), boards, rules.screening
    )
    return screened_df.select("page_id", "position", "board", "verdict")


def collect_board(
    spark: SparkSession,
    data_dir: str,
    board: Board,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Extract offers from one board's pages and write a snapshot per run to ``snapshots/<board>/run=<stamp>``."""
    pages_df = inputs.load_pages(spark, data_dir, run_dates)
    offers_df = collection.collect_offers(pages_df, [board], rules.screening).select(
        *get_snapshot_columns(board)
    )
    offers_df, run_stamps = run_in_parallel(
        spark, lambda: checkpoint(offers_df), lambda: get_run_stamps(pages_df)
    )
    save_snapshots(
        offers_df,
        board,
        f"{resolve_output_folder(spark, out_dir)}/snapshots",
        run_stamps,
    )
    return offers_df.drop("scraped_at")


def get_snapshot_columns(board: Board) -> list[str]:
    board_columns = [name for name in ["competences_extraites"] if name in board.fields]
    return [
        *collection.PAGE_ORDER,
        "run_at",
        *OFFER_FIELDS,
        *board_columns,
        "scraped_at",
    ]


def save_snapshots(
    offers: DataFrame,
    board: Board,
    snapshot_dir: str,
    run_stamps: Sequence[str],
    copies: Sequence[str] = (),
) -> None:
    """Overwrite the snapshots for ``run_stamps`` under ``<snapshot_dir>/<board>``, including runs that are now empty.

    The same snapshots are written to each directory in ``copies``.
    """
    path, *copy_paths = (f"{root}/{board.name}" for root in (snapshot_dir, *copies))
    write_run_snapshots(
        offers,
        path,
        board.snapshot_format,
        collection.PAGE_ORDER,
        run_stamps,
        copy_paths,
    )


def collect_adzuna(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened Adzuna offers with content ids and write a JSON snapshot per run."""
    return collect_board(spark, data_dir, builtin.ADZUNA, out_dir, rules)


def collect_france_travail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """France Travail's offers with decoded contracts, each id once per run, and a CSV snapshot per run."""
    return collect_board(spark, data_dir, builtin.FRANCE_TRAVAIL, out_dir, rules)


def collect_arbeitnow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened Arbeitnow offers. Deduplicate each run by id and write its CSV snapshot."""
    return collect_board(spark, data_dir, builtin.ARBEITNOW, out_dir, rules)


def collect_findwork(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect Findwork offers. Deduplicate each run before screening and write its JSON snapshot."""
    return collect_board(spark, data_dir, builtin.FINDWORK, out_dir, rules)


def collect_themuse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened offers from The Muse with content ids and write a JSON snapshot per run."""
    return collect_board(spark, data_dir, builtin.THE_MUSE, out_dir, rules)


def collect_linkedin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened LinkedIn offers, tolerating inconsistent field types, and write a CSV snapshot per run."""
    return collect_board(spark, data_dir, builtin.LINKEDIN, out_dir, rules)


def collect_jsearch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened JSearch offers. Deduplicate each run by id and write its CSV snapshot."""
    return collect_board(spark, data_dir, builtin.JSEARCH, out_dir, rules)


def collect_remotive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened Remotive offers with content ids and write a JSON snapshot per run."""
    return collect_board(spark, data_dir, builtin.REMOTIVE, out_dir, rules)


def collect_jobicy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened Jobicy offers with data-related titles and write a JSON snapshot per run."""
    return collect_board(spark, data_dir, builtin.JOBICY, out_dir, rules)


def collect_custom_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Collect screened offers from the partner feed, a board that is added purely declaratively."""
    return collect_board(spark, data_dir, PARTNER, out_dir, rules)
