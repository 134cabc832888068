"""Parse CSV text stored in a column, using each file's own header.

Spark's CSV reader applies one file's header to all files by position, which silently puts values
into the wrong columns when export schemas differ. It also cannot read text from a table column.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backtracking is disabled to keep matching linear and avoid stack overflows on long input.
_QUOTED = r'(?>"[^"]*(?:""[^"]*)*+"?)'
_FIELD = rf"{_QUOTED}?+(?>[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+)"
# A record ends at an unquoted line ending; a quote only opens at the start of a field. The
# search skips line endings between records and a leading byte-order mark.
_BOM = r"\A\x{feff}"
_RECORD = rf'(?!{_BOM})(?:(?>[^"\r\n]+)|(?<=[,\n]|\A|{_BOM}){_QUOTED}|"|\r(?!\n))++'
# Matches text followed by either an escaped quote or the closing quote and any trailing text.
_UNQUOTE_PATTERN = r'(?s)(?:\A")?+([^"]*)(?:"(")|"(.*)|\z)'
# Matches a line with no unterminated quoted field.
_CLOSED_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = re.compile(rb"%s(?:,%s)*+" % (_CLOSED_FIELD, _CLOSED_FIELD))

# A longer record indicates an unterminated quote or non-CSV input.
MAX_RECORD_BYTES = 64 * 2**20


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, header included, preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def stream_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[str]:
    """Lazily split a stream like ``split_records``. Raise ``ValueError`` on an oversized record."""
    record, bom = bytearray(), codecs.BOM_UTF8
    while line := stream.readline(max_bytes + 1):
        if len(record) + len(line) > max_bytes:
            raise ValueError(f"a record is longer than {max_bytes} bytes")
        line, bom = line.removeprefix(bom), b""
        # A continuation line always starts inside a quoted field.
        line_to_check = b'"' + line if record else line
        record += line
        if b'"' not in line_to_check or _CLOSED_LINE.fullmatch(line_to_check):
            if text := (
                record[:-1].removesuffix(b"\r") if record.endswith(b"\n") else record
            ):
                yield text.decode(errors="replace")
            record.clear()
    if record:
        yield record.decode(errors="replace")


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def field_value(raw: Column) -> Column:
    """Return the unquoted value of a raw field, or null if it is empty."""
    return (
        F.when(raw.isin("", '"', '""'), None)
        .when(raw.startswith('"'), F.regexp_replace(raw, _UNQUOTE_PATTERN, "$1$2$3"))
        .otherwise(raw)
    )


def parse_header(text: Column) -> Column:
    """Return the column names from a file's first record."""
    return F.transform(
        split_raw_fields(F.regexp_extract(text, _RECORD, 0)), field_value
    )


def find_column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name``, or null if it is absent."""
    position_from_end = F.nullif(F.array_position(F.reverse(header), name), F.lit(0))
    return (F.size(header) - position_from_end).cast("int")
