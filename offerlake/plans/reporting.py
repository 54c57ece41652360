"""Incrementally load raw input into the reporting tables.

Each job takes a list of load dates or times. Pass one for a daily run, or several for a backfill in which each
load sees only the input available at that time. The final load always processes all remaining input.
"""

from collections.abc import Container, Iterator, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.boards.builtin import BOARDS
from offerlake.boards.declaration import Board
from offerlake.functions.expressions import case_when
from offerlake.operators import mart, star
from offerlake.plans import inputs
from offerlake.plans.daily import daily_run
from offerlake.plans.loading import OfferTable
from offerlake.plans.warehouse import Mart, mart_input, update_warehouse
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import resolve_output_folder
from offerlake.sources import lake
from offerlake.sources.exports import write_report
from offerlake.sources.files import offer_files

# Default load dates and times to backfill.
MART_LOAD_DATES = (date(2026, 4, 22), date(2026, 5, 5))
FILE_LOAD_TIMES = (datetime(2026, 4, 20, tzinfo=UTC), datetime(2026, 5, 20, tzinfo=UTC))


def iter_pending_loads(
    pending_dates: Sequence[date],
    load_dates: Sequence[date],
    completed_loads: Container[date],
) -> Iterator[tuple[date, list[date]]]:
    """Yield each pending load date with its batch of run dates from ``pending_dates``, which must be sorted.

    The final load is always included, even if it is in ``completed_loads``.
    """
    *earlier_dates, last_date = sorted(load_dates)
    for load_date in [
        *(day for day in earlier_dates if day not in completed_loads),
        last_date,
    ]:
        batch_dates = [
            day for day in pending_dates if day <= load_date or load_date == last_date
        ]
        pending_dates = pending_dates[len(batch_dates) :]
        yield load_date, batch_dates


def daily_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_dates: Sequence[date] | None = None,
    load_dates: Sequence[date] = MART_LOAD_DATES,
    boards: Sequence[Board] = BOARDS,
) -> DataFrame:
    """Run the daily job up to each load date, and load its silver output into the reporting mart.

    Each load adds a full snapshot of silver, so an offer also appears under every later load date. Dates already
    in the mart are skipped, except the latest of ``load_dates``, which is reloaded. Return the facts from all
    loads with their calendar attributes and the number of lookup rows matching their source, contract and city.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    pending_dates = lake.get_run_dates(inputs.load_pages(spark, data_dir, run_dates))
    target = Mart(spark, out_dir)
    for load_date, batch_dates in iter_pending_loads(
        pending_dates, load_dates, target.fact_folders()
    ):
        daily_run(spark, data_dir, out_dir, rules, batch_dates, boards)
        tables = target.load(*mart_input(spark, data_dir, out_dir, rules, load_date))
    facts = mart.described_facts(tables)
    key_columns = ("date", "page_id", "position")
    return facts.select(*key_columns, *facts.drop(*key_columns, *mart.LOCATORS).columns)


def warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_times: Sequence[datetime] = FILE_LOAD_TIMES,
) -> DataFrame:
    """Insert offers from the files available at each load time, and add them to the star schema.

    Inserted offers use the load time as ``created_at`` and are never updated. Each load writes its record counts
    to ``reports/offer_load_<time>``. Return the facts with their dimension labels and ``first_load``: the 1-based
    index of the load that inserted the offer, or 0 if none of these loads did.
    """
    out_dir, load_times = resolve_output_folder(spark, out_dir), sorted(load_times)
    offer_table = OfferTable(spark, data_dir, out_dir)
    files = offer_files(spark, data_dir)
    for load_time in load_times:
        available_files = (
            files
            if load_time == load_times[-1]
            else files.filter(F.col("modified_at") < load_time)
        )
        counts = offer_table.load_files(available_files, load_time)
        report_columns = [
            F.lit(value).alias(name)
            for name, value in {"loaded_at": load_time, **counts._asdict()}.items()
        ]
        write_report(
            spark.range(1, numPartitions=1).select(report_columns),
            out_dir,
            f"offer_load_{load_time:%Y%m%d_%H%M%S}",
        )
        tables = update_warehouse(offer_table, data_dir, out_dir)

    is_inserted = F.col("origin") == "inserted"
    load_cases = [
        (is_inserted & (F.col("created_at") == load_time), load_number)
        for load_number, load_time in enumerate(load_times, 1)
    ]
    first_loads = offer_table.read().select(
        F.col("id").alias(star.FACT_KEY), case_when(load_cases, 0).alias("first_load")
    )
    return star.labelled_facts(tables).join(first_loads, star.FACT_KEY)
