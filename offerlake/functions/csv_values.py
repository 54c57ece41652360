"""Parse an entire CSV file stored in a single string value.

Spark's CSV reader doesn't expose row positions, applies one header to all files and repairs malformed ones.
Loading offers requires row order (to keep the first record), a separate header per file, and
rejecting a malformed file as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, let, texts

BYTE_ORDER_MARK = "\ufeff"

_CELL = r'(?>(?:"[^"]*+")++|(?!")[^,\r\n]*+)'
_NEXT_CELL = rf"\G({_CELL}),"
# Malformed lines match the second alternative, which captures nothing.
_NEXT_LINE = rf"(?s)\G[\r\n]*+(?=.)(?:({_CELL}(?:,{_CELL})*+)(?=[\r\n]|\z)|.++)"


def parse_records(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Return one array of values per record, in the order of ``fields``, or null if the file is malformed.

    Columns missing from the header are null and empty cells are ''. Blank lines are skipped.
    """
    lines = F.regexp_extract_all(
        F.ltrim(text, F.lit(BYTE_ORDER_MARK)), F.lit(_NEXT_LINE), 1
    )
    return let(
        F.transform(lines, _split_cells), lambda rows: _select_by_header(rows, fields)
    )


def _split_cells(line: Column) -> Column:
    return F.when(
        line != "",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_CELL), 1),
    )


def _select_by_header(rows: Column, fields: Sequence[str]) -> Column:
    header = F.get(rows, 0)
    is_well_formed = F.forall(
        rows, lambda row: F.array_size(row) == F.array_size(header)
    )
    field_indices = let(
        F.transform(header, _unquote),
        lambda names: F.transform(
            texts(fields), lambda field: F.array_position(names, field).cast("int") - 1
        ),
    )

    def project_rows(indices: Column) -> Column:
        return F.transform(
            F.slice(rows, 2, F.array_size(rows)),
            lambda row: F.transform(indices, lambda index: _unquote(F.get(row, index))),
        )

    return F.when(is_well_formed, let(field_indices, project_rows))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
