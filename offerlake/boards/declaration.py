"""API for declaring a board. The declaration drives screening, id generation, deduplication and snapshots."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import map_lookup, null_if, or_else
from offerlake.functions.text import join_list, title_case, trim
from offerlake.schema import BRONZE_FIELDS, REQUIRED_FIELDS

# Reads one offer field from a posting, which is a struct in the board's schema.
FieldReader = Callable[[Column], Column]


class DuplicatePolicy(Enum):
    """How to handle postings with duplicate ids within a run."""

    KEEP = auto()
    DROP_AFTER_SCREENING = auto()
    DROP_BEFORE_SCREENING = auto()


@dataclass(frozen=True)
class Board:
    """Ingestion configuration for a job board.

    Attributes:
        name: The board's value in the ``board`` column of the stored pages.
        postings_at: The JSON path of the postings array in a response.
        schema: The schema of a posting, as Spark DDL.
        fields: A reader for each offer field that the board provides. If ``id`` is unmapped or null,
            it defaults to the offer's content id.
        repeats: How to handle duplicate ids within a run.
        screened: Whether postings must pass the screening rules.
        title_keywords: If non-empty, a title must contain at least one of these keywords.
        description_length: Maximum length of the stored description. Screening uses the full text.
        snapshot_format: 'json' or 'csv'.
    """

    name: str
    postings_at: str
    schema: str
    fields: Mapping[str, FieldReader]
    repeats: DuplicatePolicy = DuplicatePolicy.KEEP
    screened: bool = True
    title_keywords: tuple[str, ...] = ()
    description_length: int = 500
    snapshot_format: str = "json"

    def __post_init__(self) -> None:
        if missing := [name for name in REQUIRED_FIELDS if name not in self.fields]:
            raise ValueError(
                f"Board {self.name!r} doesn't map the required fields {missing}"
            )
        if unknown := [name for name in self.fields if name not in BRONZE_FIELDS]:
            raise ValueError(
                f"Board {self.name!r} maps {unknown}, which aren't offer fields"
            )


def _get_nested_field(posting: Column, path: str) -> Column:
    value = posting
    for segment in path.split("."):
        value = F.get(value, int(segment)) if segment.isdigit() else value[segment]
    return value


def constant_field(value: str) -> FieldReader:
    """Build a reader that returns the same literal for every posting."""
    return lambda _: F.lit(value)


def text(path: str, default: str | None = "") -> FieldReader:
    """Build a reader for the field at a dotted ``path``. Numeric segments are array indices."""
    return lambda posting: or_else(_get_nested_field(posting, path), default)


def first_non_empty_field(*paths: str, default: str | None) -> FieldReader:
    """Build a reader that returns the first field in ``paths`` that is neither null nor empty."""
    return lambda posting: F.coalesce(
        *[null_if(_get_nested_field(posting, path), "") for path in paths],
        F.lit(default),
    )


def title_case_field(path: str) -> FieldReader:
    """Build a reader that trims a field and converts it to title case."""
    return lambda posting: title_case(trim(text(path)(posting)))


def day(path: str, default: str | None = "") -> FieldReader:
    """Build a reader that extracts the date part of an ISO timestamp."""
    return lambda posting: or_else(
        F.substring(_get_nested_field(posting, path), 1, 10), default
    )


def joined_list_field(path: str) -> FieldReader:
    """Build a reader that joins a string array into a comma-separated string."""
    return lambda posting: or_else(join_list(_get_nested_field(posting, path)), "")


def code_label_field(path: str, labels: Mapping[str, str]) -> FieldReader:
    """Build a reader that maps a code to its label. Unknown codes pass through; a null code is treated as ''."""

    def read(posting: Column) -> Column:
        code = text(path)(posting)
        return F.coalesce(map_lookup(code, labels), code)

    return read
