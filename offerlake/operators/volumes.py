"""Volume checks per run and board, and the quality gate that halts a failed run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal
from offerlake.rules import EXPECTED_VOLUMES, ExpectedVolume

# Message templates for quality reports.
FAILURE_MESSAGE = "%s: returned 0 offers (min expected: %d)"
WARNING_MESSAGE = "%s: %d offers — below minimum threshold of %d"

LATE_AFTER_MICROSECONDS = 24 * 3600 * 1_000_000


class RunHalted(RuntimeError):
    """Raised when all critical boards returned zero offers, so the run's data must not flow downstream."""


def volume_status(count: Column, minimum: Column) -> Column:
    """Return OK if the count meets the minimum; otherwise ZERO for a count of zero and LOW for any other."""
    return F.when(count >= minimum, "OK").when(count == 0, "ZERO").otherwise("LOW")


def _summarize_runs(offers: DataFrame, expected: Sequence[ExpectedVolume]) -> DataFrame:
    """Return one row per ``run_at``; ``boards`` holds each expected board's thresholds, count and status."""
    thresholds = typed_literal(
        [board._asdict() for board in expected],
        "array<struct<board: string, minimum: int, drop_limit: int, critical: boolean>>",
    )
    counts = F.array(*[F.count_if(F.col("board") == board.board) for board in expected])

    def with_count_and_status(board: Column, count: Column) -> Column:
        return board.withField("offer_count", count).withField(
            "status", volume_status(count, board["minimum"])
        )

    runs_df = offers.groupBy("run_at").agg(counts.alias("counts"))
    return runs_df.select(
        "run_at",
        F.zip_with(thresholds, "counts", with_count_and_status).alias("boards"),
    )


def check_source_volumes(
    offers: DataFrame, expected: Sequence[ExpectedVolume] = EXPECTED_VOLUMES
) -> DataFrame:
    """Classify each expected board's volume in each run as OK, LOW or ZERO."""
    boards_df = _summarize_runs(offers, expected).select("run_at", F.inline("boards"))
    return boards_df.select("run_at", "board", "offer_count", "minimum", "status")


def detect_volume_drops(
    offers: DataFrame, expected: Sequence[ExpectedVolume] = EXPECTED_VOLUMES
) -> DataFrame:
    """Compare each expected board's count with the previous run and flag drops that exceed its threshold."""
    boards_df = _summarize_runs(offers, expected).select("run_at", F.inline("boards"))
    previous_count = F.col("previous_count")
    scaled_drop = (previous_count - F.col("offer_count")) * 100
    board_window = Window.partitionBy("board").orderBy("run_at")
    return boards_df.withColumn(
        "previous_count", F.lag("offer_count").over(board_window)
    ).select(
        "run_at",
        "board",
        "offer_count",
        "previous_count",
        F.try_divide(scaled_drop, previous_count).alias("drop_pct"),
        (scaled_drop > previous_count * F.col("drop_limit"))
        .eqNullSafe(True)
        .alias("warn"),
    )


def quality_reports(
    offers: DataFrame, expected: Sequence[ExpectedVolume] = EXPECTED_VOLUMES
) -> DataFrame:
    """Build one nested report per run. A row with a null ``board`` registers a run without counting as an offer."""

    def format_messages(status: str, template: str, *fields: str) -> Column:
        matching_boards = F.filter("boards", lambda board: board["status"] == status)
        return F.transform(
            matching_boards,
            lambda board: F.format_string(template, *[board[name] for name in fields]),
        )

    details = F.transform(
        "boards",
        lambda b: F.struct(
            b["offer_count"].alias("count"), b["status"].alias("status")
        ),
    )
    critical_counts = F.filter("boards", lambda board: board["critical"])["offer_count"]
    return _summarize_runs(offers, expected).select(
        "run_at",
        F.aggregate(
            "boards.offer_count", F.lit(0).cast("long"), lambda total, n: total + n
        ).alias("total_offers"),
        F.map_from_arrays("boards.board", details).alias("sources"),
        format_messages(
            "LOW", WARNING_MESSAGE, "board", "offer_count", "minimum"
        ).alias("warnings"),
        format_messages("ZERO", FAILURE_MESSAGE, "board", "minimum").alias(
            "critical_failures"
        ),
        F.array_max(critical_counts).eqNullSafe(0).alias("halted"),
    )


def ensure_not_halted(reports: DataFrame, run_at: datetime) -> None:
    """Raise :class:`RunHalted` if the run at ``run_at`` is halted or has no report."""
    report = reports.filter(F.col("run_at") == F.lit(run_at)).first()
    if report is None or report.halted:
        reasons = (
            "; ".join(report.critical_failures) if report else "it delivered nothing"
        )
        raise RunHalted(f"The run of {run_at:%Y-%m-%d %H:%M} is halted: {reasons}")


def landed_counts(
    bronze: DataFrame, expected: Sequence[ExpectedVolume] = EXPECTED_VOLUMES
) -> DataFrame:
    """Return the record count, late record count and status for each run and board with data. Supports streaming."""
    is_late = (
        F.unix_micros("landed_at") - F.unix_micros("run_at") > LATE_AFTER_MICROSECONDS
    )
    counts_df = bronze.groupBy("run_at", "board").agg(
        F.count("*").alias("offer_count"), F.count_if(is_late).alias("late_count")
    )
    minimum_by_board = typed_literal(
        {board.board: board.minimum for board in expected}, "map<string,int>"
    )
    minimum = F.zeroifnull(F.try_element_at(minimum_by_board, "board"))
    return counts_df.withColumn("status", volume_status(F.col("offer_count"), minimum))
