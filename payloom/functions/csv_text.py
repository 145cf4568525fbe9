"""Expressions for parsing CSV text stored in a column.

``from_csv`` parses a single record with a known column count. Delivered files contain many records
and their own header, so they are split into records and cells with regular expressions instead.
Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
_QUOTED_CELL_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"?((?s:.*))'


def split_csv_records(content: Column | str) -> Column:
    """Split CSV text into records, preserving quotes and dropping line terminators and empty lines.

    Records end with LF or CRLF outside quotes; an unclosed quote extends to the end of the text.
    """
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted cell, so the record continues on the next line."""
    return line.rlike(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def split_csv_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells. Backslashes are not treated as escape characters."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def csv_header(content: Column | str) -> Column:
    """Return the cells of the first record, or an empty array if there are no records."""
    first_record = F.array_remove(
        F.array(F.regexp_extract(content, _RECORD_PATTERN, 1)), ""
    )
    return F.flatten(F.transform(first_record, lambda record: split_csv_cells(record)))


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)
