"""Parse annual salary bounds from free text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, case_when, null_if
from offerlake.functions.text import contains_any, with_unicode_whitespace
from offerlake.rules import SalaryRules

NUMBER_PATTERN = r"(\d+[.,]?\d*)"
MONTHS_PER_YEAR = 12


class SalaryBounds(NamedTuple):
    minimum: Column
    maximum: Column


def parse_annual_salary(
    salary: ColumnOrName, rules: SalaryRules = SalaryRules()
) -> SalaryBounds:
    """Parse '38-45k', '52000 EUR' or '3100€/mois' into annual bounds; both are null if there is no number.

    The first matching format takes precedence, and a missing maximum defaults to the minimum. The currency is
    ignored, and a standalone number below 100 is multiplied by 100.
    """
    text = F.lower(salary)

    def extract_amount(pattern: str, group: int) -> Column:
        digits = null_if(
            F.regexp_extract(text, with_unicode_whitespace(pattern), group), ""
        )
        return F.translate(digits, ",", ".").try_cast("double")

    range_formats = [
        (pattern, scale)
        for pattern, scale in ((rules.range_k, 1000), (rules.range_euro, 1))
        if pattern
    ]
    all_formats = range_formats + (
        [(rules.monthly_euro, MONTHS_PER_YEAR)] if rules.monthly_euro else []
    )

    fallback_amount = extract_amount(NUMBER_PATTERN, 1)
    fallback_scale = F.when(fallback_amount < 100, 100).otherwise(1)
    pay_periods = F.when(
        contains_any(text, rules.monthly_words), MONTHS_PER_YEAR
    ).otherwise(1)

    lower = F.coalesce(
        *[extract_amount(pattern, 1) * scale for pattern, scale in all_formats],
        fallback_amount * fallback_scale * pay_periods
    )
    upper = case_when(
        (
            text.rlike(with_unicode_whitespace(pattern)),
            extract_amount(pattern, 2) * scale,
        )
        for pattern, scale in range_formats
    )
    # Most offers give no amount, so a cheap digit check short-circuits the other regexes.
    has_digit = text.rlike(r"\d")
    return SalaryBounds(
        F.when(has_digit, lower), F.when(has_digit, F.coalesce(upper, lower))
    )
