"""The daily pipeline: collect, write bronze, apply the quality gate, load, then update silver, gold and the warehouse.

Every stage is idempotent: it either overwrites its output for the same dates or inserts only missing rows.
To recover from a failure at any stage, rerun the job. Silver is partitioned by run date and tracks the
bronze load behind each partition, so the job reads bronze only for dates that are new, were reingested or
have newly passed the gate. Gold merges stored daily totals and the facts append only new offers, so neither
scans the rows of older dates.
"""

import logging
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.boards.builtin import BOARDS
from offerlake.boards.declaration import Board
from offerlake.functions.dates import utc_date
from offerlake.functions.expressions import texts
from offerlake.operators.collection import PAGE_ORDER, collect_offers
from offerlake.operators.keyed import union_by_name
from offerlake.operators.silver import bronze_to_silver
from offerlake.operators.volumes import quality_reports
from offerlake.plans import inputs
from offerlake.plans.gold import update_gold
from offerlake.plans.loading import OfferTable
from offerlake.plans.silver import get_silver_table
from offerlake.plans.warehouse import update_warehouse
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.sources import lake

log = logging.getLogger(__name__)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """Process the stored pages for ``run_dates`` (default: all) and return each table's row count.

    A run is halted if all critical boards return zero offers. Its offers are written to bronze and it gets a
    quality report, but nothing flows downstream until a later run passes the gate. If collection fails for a
    board, its existing bronze data is preserved and the reports list it under ``failed_boards``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    pages_df = inputs.load_pages(spark, data_dir, run_dates)
    (offers_df, failed_boards), dates = run_in_parallel(
        spark,
        lambda: _collect_offers(pages_df, boards, rules),
        lambda: lake.get_run_dates(pages_df),
    )

    def read_bronze_partitions(partition_dates: Sequence[date]) -> DataFrame:
        return lake.read_bronze(spark, out_dir, offers_df.schema, partition_dates).drop(
            "run_date"
        )

    def write_bronze_and_reports() -> DataFrame:
        lake.write_bronze(
            offers_df,
            out_dir,
            PAGE_ORDER,
            dates,
            [b.name for b in boards if b.name not in failed_boards],
        )
        return _update_quality_reports(
            read_bronze_partitions(dates), pages_df, failed_boards, out_dir, rules
        )

    reports_df, offer_table = run_in_parallel(
        spark, write_bronze_and_reports, lambda: OfferTable(spark, data_dir, out_dir)
    )
    silver_table = get_silver_table(spark, out_dir)
    passed_gate, publish_date = _evaluate_quality_gate(reports_df)
    pending_partitions = dict(
        _get_report_digests(reports_df, passed_gate).items()
        - silver_table.editions().items()
    )
    pending_df = checkpoint(
        read_bronze_partitions(list(pending_partitions)).filter(passed_gate)
    )
    # Write the offer table before silver, because silver's partition versions mark the dates as processed.
    offer_table.insert_new(pending_df, ("run_at", *PAGE_ORDER))

    def update_operational_tables() -> dict[str, DataFrame]:
        return {
            "offres_emploi": offer_table.read(),
            **update_warehouse(offer_table, data_dir, out_dir),
        }

    def update_analytical_tables() -> dict[str, DataFrame]:
        cleaned_df = bronze_to_silver(
            pending_df, inputs.skills(spark, data_dir, rules), rules
        )
        if pending_partitions:
            silver_table.replace_days(
                cleaned_df.hint("rebalance", "_processed_at"),
                utc_date("_processed_at"),
                pending_partitions,
            )
        elif not silver_table.exists():
            silver_table.replace(cleaned_df)
        return {
            "silver": silver_table.read(),
            **update_gold(silver_table, out_dir, publish_date),
        }

    operational_tables, analytical_tables = run_in_parallel(
        spark, update_operational_tables, update_analytical_tables
    )
    tables = {"quality_reports": reports_df, **operational_tables, **analytical_tables}
    bronze_count_df = _row_count("bronze", reports_df, F.zeroifnull(F.sum("landed")))
    return union_by_name(
        [
            bronze_count_df,
            *(_row_count(name, df, F.count("*")) for name, df in tables.items()),
        ]
    )


def _row_count(name: str, rows: DataFrame, count: Column) -> DataFrame:
    return rows.agg(F.lit(name).alias("table_name"), count.alias("row_count"))


def _collect_offers(
    pages: DataFrame, boards: Sequence[Board], rules: Rules
) -> tuple[DataFrame, list[str]]:
    """Collect all boards in one pass, retrying each separately on failure. Return the offers and failed board names."""

    def try_collect(board_batch: Sequence[Board]) -> DataFrame | None:
        try:
            return checkpoint(collect_offers(pages, board_batch, rules.screening))
        except (PySparkException, Py4JJavaError):
            log.exception(
                "Collecting %s failed.", ", ".join(board.name for board in board_batch)
            )
            return None

    if (offers_df := try_collect(boards)) is not None:
        return offers_df, []
    offers_by_board = {
        board.name: offers_df
        for board in boards
        if (offers_df := try_collect([board])) is not None
    }
    if not offers_by_board:
        raise RuntimeError(
            "No board could be collected; the log has each board's error."
        )
    return union_by_name(offers_by_board.values()), [
        board.name for board in boards if board.name not in offers_by_board
    ]


def _update_quality_reports(
    bronze: DataFrame,
    pages: DataFrame,
    failed_boards: Sequence[str],
    out_dir: str,
    rules: Rules,
) -> DataFrame:
    """Write a quality report on the bronze data of each run in ``pages`` and return all stored reports."""
    offers_and_runs_df = checkpoint(
        union_by_name([bronze.select("run_at", "board"), pages.select("run_at")])
    )
    bronze_counts_df = offers_and_runs_df.groupBy("run_at").agg(
        F.count("board").alias("landed")
    )
    reports_df = quality_reports(offers_and_runs_df, rules.volumes).join(
        bronze_counts_df, "run_at"
    )
    reports_df = checkpoint(
        reports_df.withColumn("failed_boards", texts(failed_boards))
    )
    lake.write_quality_reports(reports_df, out_dir)
    return lake.read_quality_reports(bronze.sparkSession, out_dir, reports_df.schema)


def _evaluate_quality_gate(reports: DataFrame) -> tuple[Column, date]:
    """Return a predicate for runs up to the last one that passed the gate, and the date to publish them under."""
    last_passed_at = F.max(F.when(~F.col("halted"), F.col("run_at")))
    as_of = F.coalesce(last_passed_at, F.max("run_at"), F.current_timestamp())
    cutoff_micros, publish_date = reports.agg(
        F.unix_micros(last_passed_at), utc_date(as_of)
    ).first()
    if cutoff_micros is None:
        log.warning(
            "No run has passed the volume gate, so no new offer goes beyond bronze."
        )
    return (
        F.col("run_at") <= F.timestamp_micros(F.lit(cutoff_micros).cast("long")),
        publish_date,
    )


def _get_report_digests(reports: DataFrame, passed_gate: Column) -> dict[date, str]:
    """Hash the report file names of each date's passed runs. Every load writes new file names, changing the digest."""
    file_name = F.when(passed_gate, F.substring_index(F.input_file_name(), "/", -2))
    files_df = reports.select(utc_date("run_at").alias("day"), file_name.alias("name"))
    return dict(
        files_df.groupBy("day")
        .agg(F.md5(F.array_join(F.sort_array(F.collect_set("name")), ",")))
        .collect()
    )
