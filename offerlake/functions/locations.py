"""Normalize city names and French postal codes, and look up regions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, case_when, map_lookup
from offerlake.functions.text import SPACE, collapse_whitespace, title_case, trim
from offerlake.rules import LocationRules

# Reporting regions and the department numbers mapped to each.
REGION_DEPARTMENTS = {
    "Île-de-France": ("75", "92", "93", "94"),
    "PACA": ("06", "13"),
    "Auvergne-Rhône-Alpes": ("69",),
    "Occitanie": ("31", "34"),
    "Nouvelle-Aquitaine": ("33",),
    "Hauts-de-France": ("59",),
    "Pays de la Loire": ("44",),
}


def _extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\D+", "")


def postal_code(code: ColumnOrName, rules: LocationRules = LocationRules()) -> Column:
    """Return the digits of ``code`` if they form a valid postal code, otherwise null."""
    return F.regexp_substr(
        _extract_digits(code), F.lit(f"^(?={rules.postal_code_regex}).+")
    )


def padded_postal_code(code: ColumnOrName) -> Column:
    """Pad a code to five digits, restoring the leading zero that spreadsheets drop; null unless it has 4-5 digits."""
    return F.lpad(F.regexp_substr(_extract_digits(code), F.lit(r"^\d{4,5}$")), 5, "0")


def region(clean_code: ColumnOrName) -> Column:
    """Return the region for a cleaned postal code, or null if its department is unmapped."""
    region_by_department = {
        number: name
        for name, numbers in REGION_DEPARTMENTS.items()
        for number in numbers
    }
    return map_lookup(F.substring(clean_code, 1, 2), region_by_department)


def strip_country_suffix(
    city: ColumnOrName, rules: LocationRules = LocationRules()
) -> Column:
    """Collapse whitespace in ``city`` and strip each configured country suffix in order."""
    location = collapse_whitespace(city)
    for country in rules.remove_countries:
        location = F.regexp_replace(location, rf"(?iu),? ?{re.escape(country)} ?\z", "")
    return F.rtrim(location)


def normalize_city(
    location: ColumnOrName, rules: LocationRules = LocationRules()
) -> Column:
    """Return the title-cased city name, mapping districts to their city; null if shorter than two characters.

    ``location`` is referenced several times, so pass a column precomputed with :func:`strip_country_suffix`.
    """
    lowercase_location = F.lower(location)
    cases = [
        (lowercase_location.contains(alias.lower()), name)
        for alias, name in rules.city_aliases
    ]
    return title_case(case_when([*cases, (F.length(location) >= 2, F.trim(location))]))


def without_department(city: ColumnOrName) -> Column:
    """Strip the department number prefix, e.g. '69 - LYON 03' becomes 'LYON 03'."""
    return trim(F.regexp_replace(city, rf"^{SPACE}*\d+{SPACE}*-", ""))


def strip_area_suffix(city: ColumnOrName, areas: Iterable[str]) -> Column:
    """Truncate at the first comma followed by one of ``areas``, e.g. 'Berlin, Germany' becomes 'Berlin'."""
    return trim(
        F.regexp_replace(
            city, rf"(?isu),{SPACE}*(?:{'|'.join(map(re.escape, areas))}).*", ""
        )
    )
