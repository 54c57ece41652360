"""Small helpers for composing expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def or_else(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def null_if(value: ColumnOrName, *sentinels: str) -> Column:
    """Replace ``value`` with null where it exactly matches one of ``sentinels``."""
    if len(sentinels) == 1:
        return F.nullif(value, F.lit(sentinels[0]))
    value = as_column(value)
    return F.when(~value.isin(*sentinels), value)


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode a list or mapping as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def texts(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small static mapping; return null if it is missing."""
    return F.try_element_at(typed_literal(dict(mapping), "map<string,string>"), key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place, or null if ``total`` is 0."""
    return F.round(F.try_divide(as_column(part) * 100, total), 1)
