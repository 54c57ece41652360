"""Find record boundaries in a byte range and turn each split into a valid standalone file.

A range may start inside a quoted value, so it is scanned once for each possible initial parser state.
Each state is defined by its context: a short byte prefix that puts the parser in that state from outside any value.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HEAD_BYTES = 1 << 12
JSON_WHITESPACE = b" \t\r\n"


class ScanResult(NamedTuple):
    """A range's final ``state``, net change in bracket ``depth``, and best split point (``cut``) with its depth."""

    state: int
    depth: int = 0
    cut: int | None = None
    cut_depth: int = 0


class FileLayout:
    """Layout of an unsplittable file, treated as a single record. Scanning starts at offset ``origin``."""

    contexts = (b"",)
    origin = 0
    # Bracket depth at a record boundary.
    cut_depth = 0

    def scan(self, data: bytes) -> ScanResult:
        return ScanResult(0)

    def completed(self, data: bytes, is_first: bool, is_last: bool) -> bytes:
        """Return a split as a standalone file that is valid if and only if the split is valid in the source file."""
        return data


class CsvLayout(FileLayout):
    """Split at line breaks outside quotes. A quote only opens a value at the start of a field."""

    contexts = (b"", b"x", b'"')
    _LINE = rb'(?:"[^"]*+"|[^",\r\n][^,\r\n]*+|,)*+(?=[\r\n])'
    _WHOLE_CELLS = rb'(?:"[^"]*+"|(?:[^",\r\n][^,\r\n]*+)?+[,\r\n])*+'
    HEADER = rb"(?:\xef\xbb\xbf)*+[\r\n]*+" + _LINE

    def __init__(self, header: bytes):
        self.header, self.origin = header, len(header)

    def scan(self, data: bytes) -> ScanResult:
        line = re.match(self._LINE, data)
        end = re.match(self._WHOLE_CELLS, data).end()
        return ScanResult(
            {b"": 0, b'"': 2}.get(data[end : end + 1], 1), cut=line and line.end()
        )

    def completed(self, data: bytes, is_first: bool, is_last: bool) -> bytes:
        return data if is_first else self.header + data


class JsonArrayLayout(FileLayout):
    """Split at commas between elements. A placeholder number, which is not a record, replaces adjacent splits."""

    contexts = (b"", b'"', b'"\\')
    cut_depth = 1

    def scan(self, data: bytes) -> ScanResult:
        unescaped = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        codes = np.frombuffer(unescaped, np.uint8)
        quotes = np.flatnonzero(codes == ord('"'))

        def find_unquoted(mask: np.ndarray) -> np.ndarray:
            offsets = np.flatnonzero(mask)
            return offsets[np.searchsorted(quotes, offsets) % 2 == 0]

        opens, closes = (
            find_unquoted((codes == square) | (codes == curly))
            for square, curly in (b"[{", b"]}")
        )
        result = ScanResult(
            len(quotes) % 2 * (1 + unescaped.endswith(b"\\")), len(opens) - len(closes)
        )
        if not len(separators := find_unquoted(self._separators(codes))):
            return result
        # Record boundaries have the lowest nesting depth, so only the shallowest separator can be one.
        depths = np.searchsorted(opens, separators) - np.searchsorted(
            closes, separators
        )
        return result._replace(
            cut=int(separators[depths.argmin()]), cut_depth=int(depths.min())
        )

    def completed(self, data: bytes, is_first: bool, is_last: bool) -> bytes:
        return (b"" if is_first else b"[0") + data + (b"" if is_last else b",0]")

    def _separators(self, codes: np.ndarray) -> np.ndarray:
        return codes == ord(",")


class JsonLinesLayout(JsonArrayLayout):
    """Split before lines that start a JSON object."""

    cut_depth = 0

    def completed(self, data: bytes, is_first: bool, is_last: bool) -> bytes:
        if is_first and is_last:
            return data
        elements = (data.rstrip(JSON_WHITESPACE) + b"]" if is_last else data).replace(
            b"\n", b","
        )
        return super().completed(b"[" * is_first + elements, is_first, is_last)

    def _separators(self, codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] == ord("\n")) & (codes[1:] == ord("{"))


def detect_layout(
    file: pa.NativeFile, file_name: str, json_lines: bool, longest_record: int
) -> FileLayout:
    """Detect how a file can be split from its extension and leading bytes."""
    is_csv = file_name.endswith(".csv")
    length = HEAD_BYTES
    while not (
        head_match := re.match(
            CsvLayout.HEADER if is_csv else rb"[ \t\r\n]*+.", file.read_at(length, 0)
        )
    ):
        if length >= min(file.size(), longest_record):
            return FileLayout()
        length *= 4
    if is_csv:
        return CsvLayout(head_match[0])
    if head_match[0].endswith(b"["):
        return JsonArrayLayout()
    return JsonLinesLayout() if json_lines and head_match[0] == b"{" else FileLayout()


def scan_range(
    file: pa.NativeFile, layout: FileLayout, start: int, end: int
) -> list[ScanResult]:
    """Scan the bytes from ``start`` to ``end`` once per initial state. Split points are absolute file offsets."""
    start = max(start, layout.origin)
    data = file.read_at(max(end - start, 0), start)
    scans = [
        (layout.scan(context + data), start - len(context))
        for context in layout.contexts
    ]
    return [
        result if result.cut is None else result._replace(cut=result.cut + offset)
        for result, offset in scans
    ]


def find_split_points(
    scan_results: list[list[ScanResult]], boundary_depth: int
) -> list[int]:
    """Find record boundaries by propagating parser state and depth through a file's :func:`scan_range` results."""
    state, depth, split_points = 0, 0, []
    for results_by_state in scan_results:
        result = results_by_state[state]
        if result.cut is not None and depth + result.cut_depth == boundary_depth:
            split_points.append(result.cut)
        state, depth = result.state, depth + result.depth
    return split_points


def iter_splits(
    file: pa.NativeFile, layout: FileLayout, split_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Split a file about every ``split_bytes`` in one task, yielding each split's offset and standalone content."""
    scan_results = [
        scan_range(file, layout, start, start + split_bytes)
        for start in range(0, file.size(), split_bytes)
    ]
    for start, end in pairwise(
        [0, *find_split_points(scan_results, layout.cut_depth), file.size()]
    ):
        yield start, layout.completed(
            file.read_at(end - start, start), start == 0, end == file.size()
        )
