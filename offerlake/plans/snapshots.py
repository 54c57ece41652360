"""Load collector snapshot files into the offer table and silver, tracking the outcome of every offer."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.boards.builtin import BOARDS
from offerlake.boards.declaration import Board
from offerlake.functions.expressions import texts
from offerlake.operators import loading, records
from offerlake.operators.collection import collect_offers
from offerlake.operators.keyed import Lookup
from offerlake.plans import inputs
from offerlake.plans.collecting import save_snapshots, get_snapshot_columns
from offerlake.plans.loading import OfferTable
from offerlake.plans.silver import store_silver_with_lineage
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.schema import DERIVED_FIELDS, NOT_SPECIFIED, OFFER_FIELDS, STORED_FIELDS
from offerlake.sources.exports import get_run_stamps, write_report
from offerlake.sources.files import read_folder, get_file_size
from offerlake.sources.filesystem import Location

# Source priority for ids shared across boards: earlier entries win, with JSON boards ahead of CSV boards.
LOAD_ORDER = (
    *("adzuna", "findwork", "jobicy", "remotive", "themuse"),
    *("france_travail", "arbeitnow", "jsearch", "linkedin"),
)
OFFER_KEY = ["board", "run_at", "offer_no"]
RECORD_KEY = ["file_path", "position"]


def load_collected_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """Write snapshot files for all boards, then load the offer table and build silver from those files only.

    The loader reads ``snapshots/<board>/run=<stamp>``; silver is built from the copies landed under
    ``offer_files/bronze/raw/<board>/<year>/<month>/<day>``. Returns one row per offer read back from the files,
    with its load ``outcome`` ('inserted', 'skipped' or 'error') and, if ``in_silver`` is true, its derived columns.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    pages = inputs.load_pages(spark, data_dir, run_dates)
    offers = checkpoint(collect_offers(pages, boards, rules.screening))
    stamps = get_run_stamps(pages)
    run_in_parallel(
        spark,
        *[partial(_save_and_land, offers, board, stamps, out_dir) for board in boards],
    )

    def load_offer_table() -> DataFrame:
        board = F.substring_index("file_path", "/", 1)
        snapshot_records = _read_snapshot_records(
            spark, out_dir, "snapshots", board, empty_cell=NOT_SPECIFIED
        )
        snapshot_records = loading.completed(snapshot_records).withColumn(
            "turn", F.array_position(texts(LOAD_ORDER), F.col("board"))
        )
        table = OfferTable(spark, data_dir, out_dir)
        sort_columns = ["turn", *OFFER_KEY]
        # The outcome depends only on the id, title and sort columns, so only the insert shuffles the other fields.
        new_offers = table.new_among(
            snapshot_records.select("id", "titre", *sort_columns), sort_columns
        )
        inserted = new_offers.select(*OFFER_KEY, F.lit("inserted").alias("outcome"))
        fallback_outcome = F.when(loading.is_loadable(), "skipped").otherwise("error")
        classified = snapshot_records.select(
            *OFFER_KEY, fallback_outcome.alias("otherwise")
        ).join(inserted, OFFER_KEY, "left")
        outcomes = checkpoint(
            classified.select(
                *OFFER_KEY, F.coalesce("outcome", "otherwise").alias("outcome")
            )
        )
        table.insert_new(
            snapshot_records.select(*STORED_FIELDS, "file_path", *sort_columns),
            sort_columns,
        )
        return outcomes

    def build_silver_table() -> tuple[DataFrame, DataFrame]:
        bronze = _read_snapshot_records(
            spark, out_dir, "offer_files", records.lake_board()
        )
        silver = store_silver_with_lineage(
            bronze, records.lake_board(), data_dir, out_dir, rules
        )
        return bronze, silver.selectExpr(
            "_bronze_path AS file_path", "position", "_source", *DERIVED_FIELDS
        )

    outcomes, (bronze_records, silver_records) = run_in_parallel(
        spark, load_offer_table, build_silver_table
    )
    # Give the outcomes the same join key as silver so both joins share one shuffle of the offer text columns.
    outcomes = (
        bronze_records.select(*RECORD_KEY, *OFFER_KEY)
        .join(outcomes, OFFER_KEY)
        .select(*RECORD_KEY, "outcome")
    )
    joined = bronze_records.join(outcomes, RECORD_KEY).join(
        silver_records, RECORD_KEY, "left"
    )
    in_silver = F.isnotnull("_source").alias("in_silver")
    return joined.select(
        *OFFER_KEY, *OFFER_FIELDS, "outcome", in_silver, *DERIVED_FIELDS
    )


def _save_and_land(
    offers: DataFrame, board: Board, stamps: Sequence[str], out_dir: str
) -> None:
    """Write a board's snapshots and a staging copy, then move the copy into the data lake one run at a time.

    Existing lake data for these runs is archived under ``landings/``, like previous versions of a table.
    """
    to_location = partial(Location, offers.sparkSession)
    staging_dir = f"{out_dir}/landings/{uuid.uuid4().hex}"
    board_offers = offers.filter(F.col("board") == board.name).select(
        *get_snapshot_columns(board)
    )
    save_snapshots(
        board_offers, board, f"{out_dir}/snapshots", stamps, copies=[staging_dir]
    )
    lake_dir = f"{out_dir}/offer_files/{records.LAKE_PREFIX}{board.name}"
    to_location(lake_dir).make_folder()
    for stamp in stamps:
        staged = to_location(f"{staging_dir}/{board.name}/run={stamp}")
        target = to_location(
            f"{lake_dir}/{stamp[:4]}/{stamp[4:6]}/{stamp[6:8]}/{stamp}"
        )
        if target.exists():
            target.move_to(to_location(f"{staging_dir}/replaced/{board.name}/{stamp}"))
        if staged.exists():
            staged.move_to(target)


def _read_snapshot_records(
    spark: SparkSession,
    out_dir: str,
    tree: str,
    board: Column,
    empty_cell: str | None = None,
) -> DataFrame:
    """Read the records in the ``tree`` subfolder, number them per board and run, and report unreadable files."""
    all_files = read_folder(spark, f"{out_dir}/{tree}")
    non_empty_files = all_files.filter(get_file_size(all_files) > 0)
    parsed = records.parse_files(
        non_empty_files,
        empty_cell,
        json_lines=True,
        fields=(*records.RECORD_FIELDS, "run_at"),
    )
    parsed = checkpoint(
        parsed.withColumns(
            {"board": board, "run_at": F.col("run_at").try_cast("timestamp")}
        )
    )
    write_report(records.unreadable_files(parsed), out_dir, f"unreadable_{tree}")

    # A large run spans multiple files, whose names sort in offer order.
    offers = records.filter_records(parsed)
    file_key = ["file_path"]
    row_counts = offers.groupBy("board", *file_key).agg(
        F.min("run_at").alias("run_at"), F.count("*").alias("size")
    )
    row_offset = F.sum("size").over(
        Window.partitionBy("board", "run_at").orderBy(*file_key)
    ) - F.col("size")
    offers_with_offset = Lookup(
        row_counts.select(*file_key, row_offset.alias("before")), file_key
    ).attach(offers, ["position"])
    return offers_with_offset.withColumn(
        "offer_no", (F.col("before") + F.col("position")).cast("int")
    )
