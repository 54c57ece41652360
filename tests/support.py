"""Helpers for building test tables and comparing results. All offers, people and addresses in the tests are synthetic."""

import hashlib
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.schema import EMBEDDING_SIZE
from offerlake.sources.catalog import SCHEMAS, table_path

NOT_SPECIFIED = "Non précisé"
LONG_TEXT = "We build data products with Python and SQL for customers all over Europe."


def run_timestamp(day: int, hour: int = 8) -> datetime:
    """Return a UTC run timestamp for the given day of April 2026."""
    return datetime(2026, 4, 1, hour, tzinfo=UTC) + timedelta(days=day - 1)


def make_offer(id: str | None, **values) -> dict:
    """Build an offer whose defaults pass every quality rule, with ``values`` as field overrides."""
    defaults = {
        "titre": "Data Engineer",
        "entreprise": "Acme",
        "ville": "Paris",
        "source": "adzuna",
    }
    return {
        "id": id,
        **defaults,
        "description": LONG_TEXT,
        "url": f"https://jobs.example/{id}",
        **values,
    }


def make_bronze_record(record_id: int, **values) -> dict:
    """Build a valid bronze record, with ``values`` as field overrides."""
    metadata = {
        "record_id": record_id,
        "board": "adzuna",
        "run_at": run_timestamp(1),
        "landed_at": values.get("run_at", run_timestamp(1)),
    }
    return {**metadata, **make_offer(f"o{record_id}"), **values}


def make_page(page_id: int, board: str, body, **values) -> dict:
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {
        "page_id": page_id,
        "board": board,
        "run_at": run_timestamp(1),
        "stored_at": run_timestamp(1),
        "http_status": 200,
    }
    return {**metadata, "payload": payload, **values}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_embedding(*leading_values: float) -> list[float]:
    """Build an embedding by zero-padding ``leading_values`` to ``EMBEDDING_SIZE``."""
    return [
        *map(float, leading_values),
        *[0.0] * (EMBEDDING_SIZE - len(leading_values)),
    ]


class DataFolder(str):
    """A data directory path with helpers for writing test tables and files."""

    def add(self, name: str, rows: list[dict]) -> "DataFolder":
        """Append ``rows`` to a table as a new Parquet file. Missing columns are filled with null."""
        table_dir = Path(table_path(self, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
        return self

    def add_file(self, path: str, content: str | bytes) -> Path:
        target = Path(self, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)
        return target

    def add_points(self, vectors: np.ndarray) -> list[str]:
        """Write one offer and its zero-padded embedding per row of ``vectors``, and return the ids in order."""
        ids = [f"o{index:05d}" for index in range(len(vectors))]
        self.add("offres_emploi", [make_offer(id) for id in ids])
        self.add(
            "offer_vectors",
            [
                {"id": id, "embedding": make_embedding(*row)}
                for id, row in zip(ids, vectors)
            ],
        )
        return ids


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def rows(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_by_key(frame: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key`` to one column's value, or to a tuple for several columns. Keys must be unique."""
    records = rows(frame)
    result = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in records
    }
    assert len(result) == len(records), f"{key} isn't unique"
    return result


def json_lines(folder: str | Path) -> list[dict]:
    files = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats to nine significant digits."""

    def sort_rows(table) -> list[dict]:
        records = rows(table) if isinstance(table, DataFrame) else table
        return sorted(
            records, key=lambda row: [_sort_key(row[name]) for name in sorted(row)]
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row.get(name) is not None
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-11)
        }
        assert actual_row | within_tolerance == expected_row


def _sort_key(value) -> str:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value + 1.2345e-10:.5f}" if isinstance(value, float) else repr(value)
