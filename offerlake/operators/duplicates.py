"""Offer deduplication by id or content, and transitive record linkage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import any_of, or_else, texts
from offerlake.functions.identity import fingerprint
from offerlake.functions.text import trim
from offerlake.operators.components import connected_components
from offerlake.operators.keyed import Lookup, keep_first, union_by_name
from offerlake.runtime import checkpoint
from offerlake.schema import (
    NAN_STRING,
    NOT_AVAILABLE,
    NOT_SPECIFIED,
    add_missing_fields,
)

CONTENT_KEY = ("titre", "entreprise", "ville")
LINK_KEY = ("titre", "url")
LINK_RULES = (("id",), CONTENT_KEY, LINK_KEY)
PLACEHOLDERS = ("", NOT_SPECIFIED, NOT_AVAILABLE, NAN_STRING)


def deduplicate_by_id(offers: DataFrame) -> DataFrame:
    """Return the earliest record for each id, with its number of ``copies``. Null ids count as one id."""
    return keep_first(offers, ["id"], ["record_id"], copies=F.count("*"))


def deduplicate_by_content(offers: DataFrame) -> DataFrame:
    """Return the earliest record for each title, employer and city, with counts of its copies, ids and boards.

    Boards have low cardinality, so they use ``collect_set``: a second distinct count would make Spark expand every
    record into three rows before the shuffle. The number of ids per job is unbounded, so ids are never collected.
    """
    return keep_first(
        offers,
        CONTENT_KEY,
        ["record_id"],
        copies=F.count("*"),
        distinct_ids=F.count_distinct("id"),
        boards=F.size(F.collect_set("board")).cast("long"),
    )


def merge_by_priority(
    source_dfs: Sequence[DataFrame], boards: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Union the records of ``boards``, listed in descending priority, and keep the highest-priority offer per id.

    The input schemas may differ. Null and empty ids count as one id, and every missing, null or
    empty value in ``fields`` is filled with 'Non précisé'.
    """
    combined = add_missing_fields(union_by_name(source_dfs), fields).filter(
        F.col("board").isin(*boards)
    )
    priority = F.array_position(texts(boards), F.col("board"))
    merged = keep_first(
        combined.replace("", None, list(fields)), ["id"], [priority, "record_id"]
    )
    return merged.fillna(NOT_SPECIFIED, list(fields))


def link_jobs(
    offers: DataFrame, rules: Sequence[Sequence[str]] = LINK_RULES
) -> DataFrame:
    """Resolve records into distinct jobs. Two records are linked if they match on all fields of any rule.

    The graph's nodes are match keys rather than records. Each record only connects its own few
    keys, so duplicates of an offer add no new edges.
    """
    keys = F.array_compact(
        F.array(
            *[_rule_key(rule_index, fields) for rule_index, fields in enumerate(rules)]
        )
    )
    records = checkpoint(offers.select("record_id", "board", keys.alias("keys")))
    first_key = F.get("keys", 0)
    components = connected_components(
        records.select(first_key.alias("a"), F.explode("keys").alias("b"))
    )

    fallback_key = F.encode(F.col("record_id").cast("string"), "UTF-8")
    members = records.select(
        "record_id", "board", F.coalesce(first_key, fallback_key).alias("node")
    )
    members = Lookup(components, ["node"]).attach(members, ["record_id"])
    members = checkpoint(
        members.select(
            "record_id", "board", F.coalesce("component", "node").alias("job")
        )
    )
    jobs = members.groupBy("job").agg(
        F.min("record_id").alias("job_record_id"),
        F.count("*").alias("job_records"),
        F.count_distinct("board").alias("job_boards"),
    )
    return Lookup(jobs, ["job"]).attach(members, ["record_id"]).drop("job", "board")


def _rule_key(rule_index: int, fields: Sequence[str]) -> Column:
    """Build a rule's match key. It is null if any field is missing or a placeholder, to avoid linking unrelated offers."""
    is_missing = any_of(trim(or_else(name, "")).isin(*PLACEHOLDERS) for name in fields)
    return F.when(~is_missing, fingerprint(F.lit(str(rule_index)), *fields))
