"""Classify employment contracts from free-text labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, case_when
from offerlake.functions.text import contains_any, is_blank, trim
from offerlake.rules import SILVER_CONTRACTS, ContractRules


def classify_contract(
    label: ColumnOrName, rules: ContractRules = SILVER_CONTRACTS
) -> Column:
    """Return the first contract class with a keyword in ``label`` (case-insensitive), or null for a blank label."""
    lowercase_label = F.lower(label)
    cases = [
        (contains_any(lowercase_label, keywords), name)
        for name, keywords in rules.classes
    ]
    cases.append((is_blank(label), F.lit(None).cast("string")))
    if rules.keep_under:
        trimmed_label = trim(label)
        cases.append(
            (F.length(trimmed_label) < rules.keep_under, F.upper(trimmed_label))
        )
    return case_when(cases, rules.default)
