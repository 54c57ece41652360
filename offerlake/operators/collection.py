"""Extract offers from stored API responses: explode, map, screen and deduplicate with a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.boards.declaration import Board, DuplicatePolicy
from offerlake.functions import json_values
from offerlake.functions.dates import iso_text
from offerlake.functions.expressions import typed_literal, case_when, let, or_else
from offerlake.functions.identity import content_id
from offerlake.functions.text import (
    contains_any,
    is_shorter,
    normalize_for_search,
    join_with_spaces,
)
from offerlake.operators.keyed import with_pushdown_barrier, keep_first
from offerlake.rules import ScreeningRules
from offerlake.schema import BRONZE_FIELDS

LOCATOR_COLUMNS = ("page_id", "position", "board", "run_at")
PAGE_ORDER = ("page_id", "position")
SCREENED_FIELDS = ("titre", "description")
VERDICT_KEPT = "kept"


def _is_from_boards(boards: Sequence[Board]) -> Column:
    return F.col("board").isin([board.name for board in boards])


def _is_http_success() -> Column:
    return F.col("http_status").between(200, 299)


def parse_pages(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Parse the pages of ``boards`` into an array of postings (``elements``) and a parse status (``outcome``).

    The outcome is 'failed' for an HTTP error status, 'unreadable' for invalid JSON, and 'read' otherwise.
    """
    document = F.when(_is_http_success(), json_values.parse("payload"))
    parsed_pages = pages.filter(_is_from_boards(boards)).withColumn(
        "document", document
    )
    paths = dict.fromkeys(board.postings_at for board in boards)
    postings_array = case_when(
        (
            _is_from_boards([board for board in boards if board.postings_at == path]),
            json_values.get_path("document", path),
        )
        for path in paths
    )
    outcome = (
        F.when(F.isnotnull("document"), "read")
        .when(_is_http_success(), "unreadable")
        .otherwise("failed")
    )
    elements = let(postings_array, json_values.items)
    return parsed_pages.select(
        "page_id",
        "board",
        "run_at",
        elements.alias("elements"),
        outcome.alias("outcome"),
    )


def explode_postings(parsed_pages: DataFrame) -> DataFrame:
    """Explode :func:`parse_pages` output to one row per ``posting``. Non-object elements leave gaps in ``position``."""
    elements = parsed_pages.select(
        "*", F.posexplode_outer("elements").alias("position", "posting")
    )
    return elements.filter(json_values.is_object("posting")).select(
        *LOCATOR_COLUMNS, "posting"
    )


def summarize_page_health(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Count the stored, failed and unreadable pages and the parsed postings for each run and board."""
    posting_count = F.array_size(
        F.filter("elements", lambda element: json_values.is_object(element))
    )
    return (
        parse_pages(pages, boards)
        .groupBy("run_at", "board")
        .agg(
            F.count("*").alias("pages"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in ("failed", "unreadable")
            ],
            F.zeroifnull(F.sum(posting_count)).alias("postings"),
        )
    )


def screen(
    pages: DataFrame,
    boards: Sequence[Board],
    rules: ScreeningRules = ScreeningRules(),
    fields: Sequence[str] = SCREENED_FIELDS,
) -> DataFrame:
    """Map every posting to offer ``fields`` and add its screening ``verdict``. Descriptions are not truncated."""
    postings = explode_postings(parse_pages(pages.filter(_is_http_success()), boards))
    offer = case_when(
        (F.col("board") == board.name, _map_offer_fields(board, fields))
        for board in boards
    )
    offers = postings.select(*LOCATOR_COLUMNS, F.inline(F.array(offer)))
    return with_pushdown_barrier(
        offers.withColumn("verdict", _screening_verdict(boards, rules))
    )


def collect_offers(
    pages: DataFrame, boards: Sequence[Board], rules: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Return the screened, deduplicated offers of ``boards`` from ``pages``, in the bronze schema."""

    def has_duplicate_policy(*policies: DuplicatePolicy) -> Column:
        return _is_from_boards([board for board in boards if board.repeats in policies])

    passed_screening = F.col("verdict") == VERDICT_KEPT
    screened = screen(pages, boards, rules, BRONZE_FIELDS)
    candidates = screened.filter(
        passed_screening | has_duplicate_policy(DuplicatePolicy.DROP_BEFORE_SCREENING)
    )
    max_length = typed_literal(
        {board.name: board.description_length for board in boards}, "map<string,int>"
    )[F.col("board")]
    # For boards that keep duplicates, only rows from another copy of the same page are deduplicated.
    dedup_key = F.when(
        has_duplicate_policy(DuplicatePolicy.KEEP), F.concat_ws(":", *PAGE_ORDER)
    ).otherwise(or_else("id", ""))
    keyed = candidates.withColumns(
        {"description": F.left("description", max_length), "_same": dedup_key}
    )
    offers = keep_first(keyed, ["board", "run_at", "_same"], PAGE_ORDER).filter(
        passed_screening
    )
    offers_with_defaults = offers.withColumns(
        {
            "id": F.coalesce("id", content_id()),
            "competences": or_else("competences", ""),
            "scraped_at": F.coalesce("scraped_at", iso_text("run_at")),
        }
    )
    return offers_with_defaults.select(*LOCATOR_COLUMNS, *BRONZE_FIELDS)


def _map_offer_fields(board: Board, fields: Sequence[str]) -> Column:
    null_string = F.lit(None).cast("string")

    def build_offer_struct(posting: Column) -> Column:
        values = {
            name: extract(posting).cast("string")
            for name, extract in board.fields.items()
            if name in fields
        }
        return F.struct(*[values.get(name, null_string).alias(name) for name in fields])

    return let(
        json_values.as_type(F.col("posting"), StructType.fromDDL(board.schema)),
        build_offer_struct,
    )


def _screening_verdict(boards: Sequence[Board], rules: ScreeningRules) -> Column:
    def classify_by_keywords(text: Column) -> Column:
        is_spam = contains_any(text, rules.negative_keywords)
        is_technical = contains_any(text, rules.required_tech_keywords)
        return (
            F.when(is_spam, "negative")
            .when(is_technical, VERDICT_KEPT)
            .otherwise("no_tech")
        )

    title = normalize_for_search("titre")
    cases = [
        (
            _is_from_boards([board for board in boards if not board.screened]),
            VERDICT_KEPT,
        )
    ]
    for board in boards:
        if board.title_keywords:
            cases.append(
                (
                    _is_from_boards([board])
                    & ~contains_any(title, board.title_keywords),
                    "off_topic",
                )
            )
    cases.append(
        (
            is_shorter(or_else("description", ""), rules.description_min_length),
            "too_short",
        )
    )
    return case_when(
        cases,
        let(F.lower(join_with_spaces("titre", "description")), classify_by_keywords),
    )
