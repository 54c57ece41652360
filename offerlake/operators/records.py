"""Parse offer records from raw, possibly malformed JSON snapshots and CSV exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import csv_values, json_values
from offerlake.functions.expressions import let
from offerlake.operators.keyed import Lookup, union_by_name
from offerlake.runtime import SPLIT_BYTES, as_table
from offerlake.schema import BRONZE_FIELDS, LEGACY_NAMES
from offerlake.sources.files import LEGACY_REPORTS_PREFIX, is_listing, get_file_size
from offerlake.sources.splitting import pieces_of, pieces_of_cells

# Read schema for all files. Every field is a string, so postal codes keep their leading zeros.
RECORD_FIELDS = (*BRONZE_FIELDS, *LEGACY_NAMES.values())

FILE_COLUMNS = ("file_path", "modified_at")
SPLIT_COLUMNS = (*FILE_COLUMNS, "file_size", "start")

LAKE_PREFIX = "bronze/raw/"
LANDING_FILE_PATTERN = r"^(?:data/raw/[^/]*\.json|france_travail/offres_[^/]*\.csv)\z"


def is_offer_file() -> Column:
    """Check whether ``file_path`` is a JSON or CSV offer file, excluding legacy reports."""
    path = F.col("file_path")
    return (path.endswith(".json") | path.endswith(".csv")) & ~path.startswith(
        LEGACY_REPORTS_PREFIX
    )


def parse_files(
    files: DataFrame,
    empty_value: str | None = None,
    json_lines: bool = False,
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Parse offer files into one row per record, with its 0-based ``position`` in the file.

    A file without records produces one row with a null ``position``, so that it can still be tracked.
    ``readable`` is false if the file has any encoding or format error. Empty CSV cells are read as
    ``empty_value``, except for the id, which becomes null. With ``json_lines``, JSON files may also
    contain one object per line, as the collectors' snapshots do.

    Files larger than ``spark.offerlake.splitBytes`` are split and parsed in parallel. For a table of
    packed files, finding them takes one extra scan, which does no parsing.
    """
    files = files.filter(is_offer_file()).withColumn(
        "file_size", F.zeroifnull(get_file_size(files))
    )
    # Splits are reassembled by file path and modification time, so the timestamp must not be null.
    is_large = (F.col("file_size") > SPLIT_BYTES.get(files.sparkSession)) & F.isnotnull(
        "modified_at"
    )
    parsed = _parse(
        files.filter(~is_large), FILE_COLUMNS, empty_value, json_lines, fields
    )
    large_files = files.filter(is_large)
    if large_bytes := large_files.agg(F.sum("file_size")).first()[0]:
        split_files = pieces_of if is_listing(files) else pieces_of_cells
        splits = _parse(
            split_files(large_files, large_bytes, json_lines),
            SPLIT_COLUMNS,
            empty_value,
            json_lines,
            fields,
        )
        return parsed.union(
            _merge_file_splits(as_table(splits)).select(*parsed.columns)
        )
    return parsed


def _merge_file_splits(splits: DataFrame) -> DataFrame:
    """Merge parsed splits, making positions relative to the file. A file is unreadable if any of its splits is."""
    file_window = Window.partitionBy(*SPLIT_COLUMNS[:-1])
    # Unlike a row count, the max position stays correct if a file was delivered twice.
    record_count = F.zeroifnull(F.max("position") + 1)
    split_stats = splits.groupBy(*SPLIT_COLUMNS).agg(
        record_count.alias("records"), F.bool_and("readable").alias("sound")
    )
    split_offsets = split_stats.select(
        *SPLIT_COLUMNS,
        (F.sum("records").over(file_window.orderBy("start")) - F.col("records"))
        .cast("int")
        .alias("first"),
        F.bool_and("sound").over(file_window).alias("readable"),
        (F.sum("records").over(file_window) > 0).alias("has_records"),
    )
    offset_lookup = Lookup(split_offsets, SPLIT_COLUMNS)
    has_readable_records = F.col("readable") & F.col("has_records")
    records = offset_lookup.attach(filter_records(splits), ["position"]).filter(
        has_readable_records
    )
    without_records = offset_lookup.table.frame.filter(
        ~has_readable_records & (F.col("start") == 0)
    )
    return union_by_name(
        [
            records.withColumn("position", F.col("position") + F.col("first")),
            without_records,
        ]
    )


def _parse(
    files: DataFrame,
    keys: Sequence[str],
    empty_value: str | None,
    json_lines: bool,
    fields: Sequence[str],
) -> DataFrame:
    text = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    is_json = F.col("file_path").endswith(".json")
    records = F.when(is_json, _json_records(text, fields, json_lines)).otherwise(
        csv_values.parse_records(text, fields)
    )
    parsed = files.select(*keys, records.alias("records"))
    flagged = parsed.withColumn("readable", F.isnotnull("records"))
    rows = flagged.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )

    def fill_empty_cell(cell: Column, index: Column) -> Column:
        return F.when(
            ~is_json & (cell == ""), F.when(index != fields.index("id"), empty_value)
        ).otherwise(cell)

    field_exprs = [f"record[{index}] AS {name}" for index, name in enumerate(fields)]
    rows = rows.withColumn("record", F.transform("record", fill_empty_cell))
    return rows.selectExpr(*keys, "readable", "position", *field_exprs)


def _json_records(text: Column, fields: Sequence[str], json_lines: bool) -> Column:
    def to_string_array(extracted: Column) -> Column:
        return F.transform(
            F.array(*[extracted[name] for name in fields]), json_values.as_text
        )

    def ensure_array(document: Column) -> Column:
        return F.when(json_values.is_object(document), F.array(document)).otherwise(
            json_values.items(document)
        )

    document = json_values.parse(text)
    if json_lines:
        lines = F.replace(F.btrim(text, F.lit(" \t\r\n")), F.lit("\n"), F.lit(","))
        document = F.coalesce(
            json_values.parse(
                F.when(text.startswith("{"), F.format_string("[%s]", lines))
            ),
            document,
        )
    objects = F.filter(
        let(document, ensure_array), lambda item: json_values.is_object(item)
    )
    return F.transform(
        objects,
        lambda record: let(json_values.extract_fields(record, fields), to_string_array),
    )


def filter_records(parsed: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_files`, dropping placeholder rows for empty or unreadable files."""
    return parsed.filter(F.isnotnull("position")).drop("readable")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_files` skipped as unreadable."""
    return parsed.filter(~F.col("readable")).select("file_path", "modified_at")


def lake_board() -> Column:
    """Extract the job board from a path under ``bronze/raw/<board>/<year>/<month>/<day>/``."""
    return F.split_part("file_path", F.lit("/"), F.lit(3))


def lake_files(
    files: DataFrame,
    board: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the lake's offer files, optionally filtered by board and an inclusive partition date range."""
    selected = files.filter(
        F.col("file_path").startswith(
            f"{LAKE_PREFIX}{board}/" if board else LAKE_PREFIX
        )
        & is_offer_file()
    )
    date_path = F.regexp_extract("file_path", rf"^{LAKE_PREFIX}[^/]+/(\d+/\d+/\d+)/", 1)
    partition_date = F.translate(date_path, "/", "-").try_cast("date")
    if since:
        selected = selected.filter(partition_date >= since)
    if until:
        selected = selected.filter(partition_date <= until)
    return selected


def latest_lake_files(files: DataFrame, boards: list[str]) -> DataFrame:
    """Return the latest file by path for each of ``boards``, using the listing without opening any files."""
    listing = lake_files(files).select(lake_board().alias("board"), "file_path")
    latest = (
        listing.filter(F.col("board").isin(boards))
        .groupBy("board")
        .agg(F.max("file_path").alias("path"))
    )
    return files.filter(
        F.col("file_path").isin([row.path for row in latest.take(len(boards))])
    )


def landing_files(files: DataFrame) -> DataFrame:
    """Return the files that collectors stage on local disk before ingestion into the lake."""
    return files.filter(F.col("file_path").rlike(LANDING_FILE_PATTERN))


def landing_board() -> Column:
    """The board of a landing file: JSON snapshots are named after it, and all CSV is France Travail's."""
    stem = F.regexp_extract("file_path", r"([^/]*)\.json\z", 1)
    return F.when(F.col("file_path").endswith(".csv"), "france_travail").otherwise(
        F.substring_index(stem, "_", 1)
    )
