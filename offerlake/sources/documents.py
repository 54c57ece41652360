"""Plain text extraction from DOCX and simple PDF files. Unreadable files raise an exception."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from offerlake.functions.text import WHITE_SPACE
from offerlake.runtime import MAX_DECOMPRESSED_BYTES

_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_RUN_TAG_CHARS = {
    f"{_WORD_NAMESPACE}tab": "\t",
    f"{_WORD_NAMESPACE}br": "\n",
    f"{_WORD_NAMESPACE}cr": "\n",
    f"{_WORD_NAMESPACE}noBreakHyphen": "-",
}

_OBJECT_START = re.compile(
    rb"(\d+)\s+\d+\s+obj\b(.*?)(?:\b(stream)\r?\n|\bendobj\b)", re.DOTALL
)
_OBJECT_REFERENCE = rb"(\d+)\s+\d+\s+R"
_TOKEN = re.compile(
    rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*+\))*+\)|%[^\r\n]*|/?[^\s/()\[\]<>%]+|\S",
    re.DOTALL,
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.DOTALL)
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
_CUSTOM_ENCODING = re.compile(rb"/(?:Type0|Type3|Differences|MacRomanEncoding)\b")

PdfObjects = dict[int, tuple[bytes, bytes]]


class DecompressionLimitError(ValueError):
    """Raised when decompressed data exceeds the size limit, so that a decompression bomb cannot crash the task."""


def docx_text(content: bytes, limit: int = MAX_DECOMPRESSED_BYTES.default) -> str:
    """Extract the non-blank paragraphs of a DOCX body, one per line. Tables are skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entry = archive.getinfo("word/document.xml")
        if entry.file_size > limit:
            raise DecompressionLimitError(f"the document inflates beyond {limit} bytes")
        body = ElementTree.fromstring(archive.read(entry)).find(
            f"{_WORD_NAMESPACE}body"
        )
    paragraphs = (
        "".join(
            (
                (element.text or "")
                if element.tag == f"{_WORD_NAMESPACE}t"
                else _RUN_TAG_CHARS.get(element.tag, "")
            )
            for run in paragraph.iter(f"{_WORD_NAMESPACE}r")
            for element in run
        )
        for paragraph in body.findall(f"{_WORD_NAMESPACE}p")
    )
    return "\n".join(text for text in paragraphs if text.strip(WHITE_SPACE))


def simple_pdf_text(content: bytes, limit: int = MAX_DECOMPRESSED_BYTES.default) -> str:
    """Extract text from a PDF that has uncompressed or Flate streams, WinAnsi fonts and one string per line.

    More complex files are rejected to avoid incorrect output; supply the job with a full PDF library for those.
    """
    if not content.startswith(b"%PDF-") or not content.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF file")
    objects = dict(_iter_pdf_objects(content))
    if re.search(rb"/Encrypt\s+" + _OBJECT_REFERENCE, content) or any(
        _CUSTOM_ENCODING.search(obj[0]) for obj in objects.values()
    ):
        raise ValueError("the file is encrypted or its fonts have their own encoding")
    catalog_id = int(re.findall(rb"/Root\s+" + _OBJECT_REFERENCE, content)[-1])
    (page_tree_id,) = _parse_references(objects[catalog_id][0], b"Pages")
    return "\n".join(
        "\n".join(_extract_text_lines(page))
        for page in _iter_page_contents(objects, page_tree_id, set(), limit)
    )


def _iter_pdf_objects(content: bytes) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
    """Yield ``(object_id, (dictionary, raw_stream))`` for each PDF object."""
    offset = 0
    while match := _OBJECT_START.search(content, offset):
        object_id, dictionary, has_stream = match.groups()
        offset = match.end()
        if has_stream:
            length_match = re.search(rb"/Length\s+(\d++)(?!\s+\d+\s+R)", dictionary)
            offset = content.index(
                b"endstream", offset + (int(length_match[1]) if length_match else 0)
            )
        yield int(object_id), (dictionary, content[match.end() : offset])


def _parse_references(dictionary: bytes, key: bytes) -> list[int]:
    match = re.search(
        rb"/" + key + rb"\s*(\[[^\]]*\]|" + _OBJECT_REFERENCE + rb")", dictionary
    )
    return (
        [int(object_id) for object_id in re.findall(_OBJECT_REFERENCE, match[1])]
        if match
        else []
    )


def _iter_page_contents(
    objects: PdfObjects, node_id: int, visited: set[int], limit: int
) -> Iterator[bytes]:
    if node_id in visited:
        raise ValueError("the page tree has a loop")
    visited.add(node_id)
    dictionary = objects[node_id][0]
    if b"/Kids" in dictionary:
        for child_id in _parse_references(dictionary, b"Kids"):
            yield from _iter_page_contents(objects, child_id, visited, limit)
    else:
        yield b"\n".join(
            _decode_stream(*objects[ref], limit)
            for ref in _parse_references(dictionary, b"Contents")
        )


def _decode_stream(dictionary: bytes, stream: bytes, limit: int) -> bytes:
    if b"/Filter" not in dictionary:
        return stream
    decompressor = zlib.decompressobj()
    content = decompressor.decompress(stream, limit + 1)
    if len(content) > limit:
        raise DecompressionLimitError(f"a stream inflates beyond {limit} bytes")
    if not decompressor.eof:
        raise ValueError("a stream is cut off")
    return content


def _extract_text_lines(page: bytes) -> Iterator[str]:
    tokens = _TOKEN.findall(page)
    for operand, operator in zip(tokens, tokens[1:]):
        if operator in (b"Tj", b"TJ", b"'", b'"'):
            if not (operand.startswith(b"(") and operand.endswith(b")")):
                raise ValueError("text isn't shown as one plain string per line")
            yield _ESCAPE.sub(_decode_escape, operand[1:-1]).decode("cp1252")


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else _ESCAPE_MAP.get(character, character)
    )
