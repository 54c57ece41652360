"""Build the silver table from bronze records or directly from files."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlake.boards.builtin import BOARDS
from offerlake.operators import records
from offerlake.operators.silver import bronze_to_silver, compute_pass_rates, to_silver
from offerlake.plans import inputs
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, resolve_output_folder
from offerlake.schema import BRONZE_FIELDS
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import write_report
from offerlake.sources.files import offer_files, read_folder
from offerlake.sources.filesystem import Location
from offerlake.sources.tables import DatedTable

log = logging.getLogger(__name__)

FILE_RECORD_COLUMNS = ("file_path", "position", *BRONZE_FIELDS)


def get_silver_table(spark: SparkSession, out_dir: str) -> DatedTable:
    """Return the silver table under ``out_dir``."""
    return DatedTable(spark, f"{out_dir}/silver")


def store_silver(silver: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the silver table unless ``silver`` is empty, and return the table's current contents.

    The previous version is retained as a timestamped snapshot.
    """
    table = get_silver_table(silver.sparkSession, out_dir)
    log.info("Silver: %d rows kept", table.replace(silver, unless_empty=True))
    return table.read()


def build_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild silver from all bronze records: apply quality filters and derive contract, salary, location and skills."""
    input_metrics = Observation()
    bronze = read_table(spark, data_dir, "bronze_offers", spread=True).observe(
        input_metrics, F.count("*").alias("rows")
    )
    silver = bronze_to_silver(bronze, inputs.skills(spark, data_dir, rules), rules)
    stored_silver = store_silver(silver, resolve_output_folder(spark, out_dir))
    log.info("Silver: %s rows in", input_metrics.get.get("rows", 0))
    return stored_silver


def audit_silver_pass_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each board's bronze-to-silver pass rate and rejected record counts by reason."""
    return compute_pass_rates(
        read_table(spark, data_dir, "bronze_offers"), rules.quality
    )


def read_offer_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Read all JSON and CSV offer files into string columns, with each record's file path and position.

    Unreadable files are skipped and listed under ``reports/unreadable_files``. If ``json_lines`` is set,
    JSON Lines files, such as the collectors' snapshots, are also accepted.
    """
    return _read_records(
        offer_files(spark, data_dir), resolve_output_folder(spark, out_dir), json_lines
    )


def silver_from_bronze_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    board: str | None = None,
    since: date | None = None,
    until: date | None = None,
    run_at: datetime | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Rebuild silver from the data lake files, optionally filtered by board and partition date range."""
    files = records.lake_files(offer_files(spark, data_dir), board, since, until)
    return _build_silver_from_files(
        files, records.lake_board(), data_dir, out_dir, rules, run_at, json_lines
    )


def silver_from_latest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_at: datetime | None = None,
    board_names: Sequence[str] = tuple(board.name for board in BOARDS),
) -> DataFrame:
    """Build a silver table of current offers using only each board's latest data lake file."""
    files = records.latest_lake_files(offer_files(spark, data_dir), list(board_names))
    return _build_silver_from_files(
        files, records.lake_board(), data_dir, out_dir, rules, run_at
    )


def silver_from_landing_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    lake: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild silver from ``lake``, falling back to the landing folders if it is unset or unreachable."""
    if lake and Location.is_reachable(spark, f"{lake}/{records.LAKE_PREFIX}"):
        files = records.lake_files(read_folder(spark, lake))
        board = records.lake_board()
    else:
        log.info("No lake can be reached; building silver from the landing folders.")
        files = records.landing_files(offer_files(spark, data_dir))
        board = records.landing_board()
    return _build_silver_from_files(files, board, data_dir, out_dir, rules, run_at)


def store_silver_with_lineage(
    offers: DataFrame,
    board: Column,
    data_dir: str,
    out_dir: str,
    rules: Rules,
    run_at: datetime | None = None,
) -> DataFrame:
    """Transform file records to silver and write them with :func:`store_silver`.

    Adds lineage columns for ``board``, the source file and ``run_at``.
    """
    silver = to_silver(
        offers.select(*FILE_RECORD_COLUMNS),
        inputs.skills(offers.sparkSession, data_dir, rules),
        rules,
    )
    silver_with_lineage = silver.withColumns(
        {"_source": board, "_processed_at": F.lit(run_at or datetime.now(UTC))}
    )
    return store_silver(
        silver_with_lineage.withColumnRenamed("file_path", "_bronze_path"), out_dir
    )


def _read_records(files: DataFrame, out_dir: str, json_lines: bool) -> DataFrame:
    parsed = checkpoint(records.parse_files(files, json_lines=json_lines))
    write_report(records.unreadable_files(parsed), out_dir, "unreadable_files")
    return records.filter_records(parsed).select(*FILE_RECORD_COLUMNS)


def _build_silver_from_files(
    files: DataFrame,
    board: Column,
    data_dir: str,
    out_dir: str | None,
    rules: Rules,
    run_at: datetime | None,
    json_lines: bool = False,
) -> DataFrame:
    out_dir = resolve_output_folder(files.sparkSession, out_dir)
    offers = _read_records(files, out_dir, json_lines)
    return store_silver_with_lineage(
        offers, board, data_dir, out_dir, rules, run_at
    ).drop("_processed_at")
