"""Extract attributes from the lowercased text of a French or English résumé."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, as_column, case_when
from offerlake.functions.text import with_unicode_whitespace

# Patterns for explicitly stated years of experience and for the start year of a current job.
STATED_YEARS_PATTERNS = (
    r"(\d+)\s*(?:ans?|years?)\s*(?:d['e\s]|of\s+)?exp[ée]rience",
    r"exp[ée]rience\s+(?:de\s+)?(\d+)\s*(?:ans?|years?)",
)
START_YEAR_PATTERNS = (
    r"depuis\s+(20\d{2})",
    r"(20\d{2})\s*[-–]\s*(?:présent|present|aujourd'hui|now|current)",
)
MAX_STATED_YEARS = 40

# Experience bands as (label, minimum years) pairs.
EXPERIENCE_BANDS = (("5+ ans", 5), ("3-5 ans", 3), ("1-2 ans", 1))
LOWEST_BAND = "Moins d'1 an"


def extract_years_of_experience(
    lowercase_text: ColumnOrName, current_year: int
) -> Column:
    """Return the maximum plausible years of experience, stated or derived from a start year, or null if absent."""

    def extract_numbers(patterns: Iterable[str], max_value: int) -> Column:
        matches = F.concat(
            *[
                F.regexp_extract_all(
                    lowercase_text, F.lit(with_unicode_whitespace(p)), 1
                )
                for p in patterns
            ]
        )
        return F.filter(
            matches.cast("array<double>"), lambda number: number <= max_value
        )

    stated_years = F.array_max(extract_numbers(STATED_YEARS_PATTERNS, MAX_STATED_YEARS))
    elapsed_years = current_year - F.array_min(
        extract_numbers(START_YEAR_PATTERNS, current_year)
    )
    return F.greatest(stated_years, elapsed_years).cast("int")


def experience_band(years: ColumnOrName) -> Column:
    """Map years of experience to a band label. Null maps to the lowest band."""
    years = as_column(years)
    return case_when(
        [(years >= min_years, band) for band, min_years in EXPERIENCE_BANDS],
        LOWEST_BAND,
    )
