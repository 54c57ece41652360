"""Encode request search terms and their matches in offers as lists of needle IDs.

A needle is a substring that a request searches for in a given field. A request that lists it n times gets n IDs
for it, and an offer that contains it gets all of them. Scoring then reduces to a set intersection size, and offer
text is scanned once regardless of the number of requests.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import let, texts
from offerlake.operators.dictionary import with_matched_terms
from offerlake.operators.keyed import Lookup
from offerlake.operators.search.arrays import iter_chunks
from offerlake.operators.search.ranking import Ranking
from offerlake.operators.search.signals import NeedleFinder
from offerlake.runtime import TILE_ROWS, as_table, limit_arrow_batch_size, measure

NEEDLE_COLUMNS = ["field", "needle", "repetition"]

# Maps each field to the offer text columns searched for its needles. Values must be lowercase and non-null.
SearchFields = Mapping[str, Sequence[Column]]


class Postings:
    """Assigns IDs to the needles in ``requests``, keyed by its first column. Each of ``fields`` is a needle array.

    Attributes:
        requests: The remaining request columns plus ``members``, the needle IDs. Null and empty needles are ignored.
        are_few: Whether the requests fit in one tile and were indexed on the driver.
    """

    def __init__(self, requests: DataFrame, fields: Sequence[str]):
        spark = requests.sparkSession
        sized_requests = measure(requests)
        self.are_few = (
            sized_requests.fits_broadcast
            and sized_requests.rows <= TILE_ROWS.get(spark)
        )
        if self.are_few:
            indexed_requests, needle_table = _index_needles_locally(
                sized_requests.frame.toArrow(), fields
            )
            self.requests = spark.createDataFrame(indexed_requests).coalesce(1)
        else:
            self.requests, self._needles = _index_needles_by_join(
                sized_requests.frame, fields
            )
            needle_table = (
                self._needles.table.frame.toArrow()
                if self._needles.table.fits_broadcast
                else None
            )
        self._shared = (
            None if needle_table is None else spark.sparkContext.broadcast(needle_table)
        )

    def of_offers(
        self, offers: DataFrame, key: str, search_fields: SearchFields
    ) -> DataFrame:
        """Return ``(key, members)`` with the IDs of the needles found in each offer."""
        text_df, fields = _select_search_texts(offers, key, search_fields)
        if self._shared is None:
            return self._joined(
                text_df.select(key, F.posexplode(F.array(*text_df.columns[1:]))), fields
            )
        schema = offers.select(
            key, F.array().cast("array<long>").alias("members")
        ).schema.toNullable()
        limit_arrow_batch_size(offers.sparkSession)
        return text_df.mapInArrow(self._scanner(fields), schema)

    def ranked(
        self, ranking: Ranking, offers: DataFrame, search_fields: SearchFields
    ) -> DataFrame:
        """Rank the output of :meth:`of_offers` for each request, within the offer scan tasks when possible."""
        (key,) = ranking.row_columns
        if self._shared is None:
            return ranking.over_all(
                self.requests, self.of_offers(offers, key, search_fields)
            )
        text_df, fields = _select_search_texts(offers, key, search_fields)
        return replace(ranking, prepare=self._scanner(fields)).over_all(
            self.requests, text_df
        )

    def _scanner(
        self, fields: Sequence[str]
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        broadcast_needles = self._shared
        return lambda batches: _build_posting_lists(
            broadcast_needles.value, fields, batches
        )

    def _joined(self, exploded_texts: DataFrame, fields: Sequence[str]) -> DataFrame:
        needles = self._needles.table.frame
        key = exploded_texts.columns[0]
        vocabulary = needles.selectExpr("needle AS term", "0 AS order").distinct()
        matched = with_matched_terms(
            as_table(exploded_texts), "needles", "col", vocabulary, whole_words=False
        )
        hits = as_table(
            matched.select(key, texts(fields)[F.col("pos")], F.explode("needles")).toDF(
                key, *NEEDLE_COLUMNS[:2]
            )
        )
        id_lookup = Lookup(
            needles.groupBy(*NEEDLE_COLUMNS[:2]).agg(
                F.collect_list("member").alias("numbers")
            ),
            NEEDLE_COLUMNS[:2],
        )
        matched_ids = id_lookup.attach(hits, [key], "inner").select(
            key, F.explode("numbers").alias("member")
        )
        return matched_ids.groupBy(key).agg(_collect_members())


def _index_needles_locally(
    requests: pa.Table, fields: Sequence[str]
) -> tuple[pa.Table, pa.Table]:
    needle_ids, members = {}, []
    for request in requests.select(fields).to_pylist():
        counts = Counter(
            (field, needle)
            for field in fields
            for needle in request[field] or ()
            if needle
        )
        entries = (
            (*needle_key, repetition)
            for needle_key, count in counts.items()
            for repetition in range(count)
        )
        members.append(
            sorted(needle_ids.setdefault(entry, len(needle_ids)) for entry in entries)
        )
    columns = [
        pa.array([entry[i] for entry in needle_ids], pa.string()) for i in (0, 1)
    ]
    needles = pa.table(
        [*columns, np.arange(len(needle_ids))], ["field", "needle", "member"]
    )
    return (
        requests.drop_columns(fields).append_column(
            "members", pa.array(members, pa.list_(pa.int64()))
        ),
        needles,
    )


def _index_needles_by_join(
    requests: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, Lookup]:
    def build_entries(field: str) -> Column:
        def index_repeats(needles: Column) -> Column:
            return F.transform(
                needles,
                lambda n, i: F.struct(
                    F.lit(field), n, i - F.array_position(needles, n)
                ),
            )

        entries = let(
            F.sort_array(
                F.filter(F.coalesce(field, texts([])), lambda needle: needle != "")
            ),
            index_repeats,
        )
        return entries.cast(
            "array<struct<field: string, needle: string, repetition: long>>"
        )

    other_cols = requests.drop(*fields).columns
    exploded = requests.select(
        *other_cols, F.inline(F.concat(*map(build_entries, fields)))
    )
    needles = Lookup(
        exploded.select(*NEEDLE_COLUMNS)
        .distinct()
        .withColumn("member", F.monotonically_increasing_id()),
        NEEDLE_COLUMNS,
    )
    return (
        as_table(
            needles.attach(exploded, other_cols[:1], "inner")
            .groupBy(*other_cols)
            .agg(_collect_members())
        ),
        needles,
    )


def _select_search_texts(
    offers: DataFrame, key: str, search_fields: SearchFields
) -> tuple[DataFrame, list[str]]:
    """Return the key and searchable text columns of ``offers``, along with the field name for each text column."""
    columns = [
        column.alias(f"text_{i}")
        for i, column in enumerate(chain(*search_fields.values()))
    ]
    return offers.select(key, *columns), [
        field for field, field_cols in search_fields.items() for _ in field_cols
    ]


def _collect_members() -> Column:
    return F.sort_array(F.collect_set("member")).alias("members")


def _build_posting_lists(
    needles: pa.Table, fields: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield posting lists for batches that have a key column followed by one text column per entry in ``fields``."""
    needles = needles.sort_by("member").append_column(
        "place", pa.array(np.arange(len(needles)))
    )
    members = needles["member"].combine_chunks()
    matchers = {}
    for field in set(fields):
        grouped = (
            needles.filter(pc.equal(needles["field"], field))
            .group_by("needle")
            .aggregate([("place", "list")])
        )
        matchers[field] = (
            NeedleFinder(grouped["needle"].combine_chunks()),
            grouped["place_list"].combine_chunks(),
        )
    for chunk in iter_chunks(batches):
        pairs = []
        for (finder, member_indices), column in zip(
            map(matchers.get, fields), chunk.columns[1:]
        ):
            row_idx, needle_idx = finder.occurrences(column)
            matched = member_indices.take(needle_idx)
            pairs.append(
                np.repeat(row_idx, matched.value_lengths()) * len(members)
                + matched.flatten().to_numpy()
            )
        row_idx, member_idx = np.divmod(np.unique(np.concatenate(pairs)), len(members))
        offsets = np.searchsorted(row_idx, np.arange(chunk.num_rows + 1)).astype(
            np.int32
        )
        yield chunk.select([0]).append_column(
            "members", pa.ListArray.from_arrays(offsets, members.take(member_idx))
        )
