"""Distributed directory listing, file reads and parsing of file splits. Some files are deliberately corrupted."""

import csv
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.operators import records
from offerlake.runtime import MAX_DECOMPRESSED_BYTES, SPLIT_BYTES, as_table
from offerlake.sources import folders, layouts
from offerlake.sources.files import offer_files, read_folder
from offerlake.sources.filesystem import Location
from offerlake.sources.splitting import pieces_of, pieces_of_cells
from offerlake.streaming.offers import stream_load_offers
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_offer,
    rows,
    run_timestamp,
)

tricky_text = st.text('"\\,\r\n{}[]é a', max_size=8)
json_values = st.recursive(
    tricky_text | st.integers(), lambda inner: st.lists(inner, max_size=3), max_leaves=5
)
json_objects = st.lists(
    st.dictionaries(tricky_text, json_values, max_size=3), min_size=1, max_size=6
)


def split_file(name: str, content: bytes, split_bytes: int) -> list[bytes]:
    file = pa.BufferReader(content)
    layout = layouts.detect_layout(file, name, json_lines=True, longest_record=1 << 20)
    return [split for _, split in layouts.iter_splits(file, layout, split_bytes)]


@settings(deadline=None)
@given(
    st.lists(st.tuples(tricky_text, tricky_text), min_size=1),
    st.integers(1, 30),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_splits_preserve_rows_in_order(lines, split_bytes, line_end):
    def format_field(text: str) -> str:
        needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    content = "".join(
        ",".join(map(format_field, line)) + line_end for line in lines
    ).encode("utf-8-sig")
    buffers = [
        io.StringIO(split.decode("utf-8-sig"), newline="")
        for split in split_file("a.csv", content, split_bytes)
    ]
    tables = [
        [tuple(line) for line in csv.reader(buffer, strict=True) if line]
        for buffer in buffers
    ]
    assert {table[0] for table in tables} == {lines[0]}
    assert [line for table in tables for line in table[1:]] == lines[1:]
    assert split_bytes > 1 or max(map(len, tables)) <= 2


@settings(deadline=None)
@given(json_objects, st.integers(1, 30), st.sampled_from([None, 1, "lines"]))
def test_json_splits_preserve_objects_in_order(objects, split_bytes, style):
    text = (
        "\n".join(map(json.dumps, objects)) + "\n"
        if style == "lines"
        else json.dumps(objects, indent=style)
    )
    splits = split_file("a.json", text.encode(), split_bytes)
    parsed_splits = [
        (
            json.loads(split)
            if split.startswith(b"[")
            else map(json.loads, split.splitlines())
        )
        for split in splits
    ]
    assert [item for items in parsed_splits for item in items if item != 0] == objects
    assert split_bytes > 1 or style == "lines" or len(splits) == len(objects)


@pytest.mark.parametrize("json_lines", [False, True])
def test_split_parsing_matches_unsplit_for_valid_and_corrupt_files(
    spark, data, setting, json_lines
):
    offers = [
        {"id": i, "titre": 'a "b", \\', "skills": ["],[", {"x": [1, 2]}], "url": "é\n"}
        for i in range(5)
    ]
    originals = {
        "flat.json": json.dumps([*offers, 7, [offers[0]]]),
        "pretty.json": "\n " + json.dumps(offers, indent=1, ensure_ascii=False),
        "lines.json": "\r\n".join(map(json.dumps, offers)) + "\n\n",
        "lone.json": json.dumps(offers[0] | {"more": offers}, indent=0),
        "none.json": "[" + " " * 40 + "]",
        "quoted.csv": '\ufeff\n"ti\ntre",id,url\r\n'
        + '"a\n""b"",",5" disk,\n\né,"",x\r' * 4,
        "header.csv": "id,titre,entreprise,ville,url",
    }
    rng = random.Random(8)
    for name, text in originals.items():
        data.add_file(f"offer_files/{name}", content := text.encode())
        for trial in range(60):
            offset = rng.randrange(len(content))
            noise = rng.choice([b"", b'"', b",", b"\n", b"]", b"[", b"\\", b"\xff"])
            data.add_file(
                f"offer_files/{trial}/{name}",
                content[:offset] + noise + content[offset + trial % 2 :],
            )

    files_df = offer_files(spark, data)
    unsplit_rows = rows(records.parse_files(files_df, "empty", json_lines))
    assert 100 < sum(not row["readable"] for row in unsplit_rows) < 350
    setting(SPLIT_BYTES.key, 23)
    assert_same_rows(records.parse_files(files_df, "empty", json_lines), unsplit_rows)
    packed_df = as_table(files_df.select("file_path", "modified_at", "file_bytes"))
    assert_same_rows(records.parse_files(packed_df, "empty", json_lines), unsplit_rows)


def test_large_file_in_binary_column_is_parsed_in_parallel_with_same_results(
    spark, data, out, setting
):
    content = (
        "id,titre\n" + "".join(f'{i % 3000},"x\n{i}"\n' for i in range(5000))
    ).encode()
    large_file = {
        "file_path": "scrapers/a.csv",
        "modified_at": run_timestamp(1),
        "file_bytes": content,
    }
    null_mtime_file = large_file | {"file_path": "z.csv", "modified_at": None}
    null_content_file = {"file_path": "b.json", "modified_at": run_timestamp(1)}
    files_df = offer_files(
        spark,
        data.add(
            "offer_files", [large_file, large_file, null_mtime_file, null_content_file]
        ),
    )
    unsplit_rows = rows(records.parse_files(files_df))

    setting(SPLIT_BYTES.key, 2000)
    single_file_df = files_df.filter("file_path = 'z.csv'").withColumn(
        "file_size", F.lit(len(content))
    )
    partition_ids, lengths = zip(
        *pieces_of_cells(single_file_df, 60_000)
        .select(F.spark_partition_id(), F.length("file_bytes"))
        .collect()
    )
    assert (
        len(set(partition_ids)) == min(spark.sparkContext.defaultParallelism, 31)
        and max(lengths) < 2100
    )
    assert_same_rows(records.parse_files(files_df), unsplit_rows)
    assert collect_by_key(stream_load_offers(spark, data, out), "id", "titre") == {
        str(n): f"x\n{n}" for n in range(3000)
    }


def test_large_file_is_split_across_tasks_and_oversized_record_is_rejected(
    spark, data, setting
):
    setting(SPLIT_BYTES.key, 2000)
    setting(MAX_DECOMPRESSED_BYTES.key, 5000)
    data.add_file(
        "offer_files/a.csv",
        "id,titre\n" + "".join(f'{i},"x\n,y"\n' for i in range(5000)),
    )
    splits_df = pieces_of(offer_files(spark, data), 60_000).select(
        F.spark_partition_id(), F.length("file_bytes")
    )
    partition_ids, lengths = zip(*splits_df.collect())
    assert (
        len(set(partition_ids)) == min(spark.sparkContext.defaultParallelism, 31)
        and max(lengths) < 2100
    )

    data.add_file("offer_files/b.csv", 'id,titre\n1,"' + "x" * 20_000 + '"\n')
    parsed_df = records.parse_files(offer_files(spark, data))
    assert collect_by_key(records.filter_records(parsed_df), "position", "id") == {
        i: str(i) for i in range(5000)
    }
    assert [row["file_path"] for row in rows(records.unreadable_files(parsed_df))] == [
        "b.csv"
    ]


def test_distributed_listing_skips_uncommitted_files(spark, data, monkeypatch):
    committed = {f"{a}/_{b}/.c/{a}{b}.json": a * b for a in "xyz" for b in range(3)} | {
        "_SUCCESS": ""
    }
    uncommitted = [
        "x/_temporary/0/attempt_1/part-0.json",
        ".spark-staging-1/a.json",
        "a.csv._COPYING_",
        "x/.a.csv.crc",
    ]
    for path, content in (committed | dict.fromkeys(uncommitted, "{}")).items():
        data.add_file(f"a tree/{path}", content)
    monkeypatch.setattr(folders, "EXTRA_FOLDERS", 1)
    for name in ("matches", "has_matches", "content"):
        monkeypatch.delattr(Location, name)
    actual = collect_by_key(
        read_folder(spark, f"{data}/a tree"), "file_path", "file_bytes"
    )
    assert actual == {path: content.encode() for path, content in committed.items()}


def test_viewfs_mount_is_resolved_and_unknown_filesystem_falls_back_to_spark(
    spark, data, monkeypatch, caplog
):
    for name in ("a.json", "_b.json"):
        data.add_file(f"tree/{name}", "{}")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trees.link./data", f"file://{data}"
    )
    assert read_folder(spark, "viewfs://trees/data/tree").count() == 2
    monkeypatch.setitem(folders.ARROW_SCHEMES, "file", "unknown")
    assert collect_by_key(
        read_folder(spark, "viewfs://trees/data/tree"), "file_path", "file_bytes"
    ) == {"a.json": b"{}"}
    assert "Only Spark can open" in caplog.text


def test_stream_reprocesses_only_modified_files(spark, data, out):
    def list_output_files() -> set[Path]:
        return {file for file in Path(out).rglob("part-*")}

    data.add_file("offer_files/_a.json", json.dumps(make_offer("a")))
    truncated_file = data.add_file(
        "offer_files/b.json", json.dumps(make_offer("b"))[:20]
    )
    assert collect_by_key(stream_load_offers(spark, data, out), "id", "file_path") == {
        "a": "_a.json"
    }
    files_before = list_output_files()
    assert (
        stream_load_offers(spark, data, out).count() == 1
        and list_output_files() == files_before
    )

    truncated_file.write_text(json.dumps(make_offer("b")))
    assert stream_load_offers(spark, data, out).count() == 2
    assert sorted(
        row["id"] for row in rows(spark.read.parquet(f"{out}/arrivals/after-*/*"))
    ) == ["a", "b"]
