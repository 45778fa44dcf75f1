"""Task-side readers for a zip archive or member. Only a few blocks are in memory at a time."""

from __future__ import annotations

import codecs
import csv
import io
import re
import struct
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any, BinaryIO, TextIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

ZipEntry = Mapping[str, Any]

# Schema of a central directory entry, which has all the metadata a task needs to read a member.
ENTRY_TYPE = """struct<
    place: int, filename: string, header_offset: long, flag_bits: int, compress_type: int,
    compress_size: long, file_size: long, CRC: long
>"""
_ZIP_INFO_FIELDS = re.findall(r"(\w+):", ENTRY_TYPE)[1:]
# A local header's signature, and the lengths of the name and the extra field that follow it.
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_BLOCK_BYTES = 4 * 2**20


def header_key(header: str) -> str:
    """Normalize a header: trim it, lowercase it and replace spaces with underscores."""
    return header.strip().lower().replace(" ", "_")


def read_central_directory(archive: BinaryIO) -> list[ZipEntry]:
    """List the file entries of a zip or ZIP64 archive, reading only the end of the archive."""
    with zipfile.ZipFile(archive) as zip_file:
        files = [info for info in zip_file.infolist() if not info.is_dir()]
    return [
        {"place": index} | {field: getattr(info, field) for field in _ZIP_INFO_FIELDS}
        for index, info in enumerate(files)
    ]


def open_member(archive: BinaryIO, entry: ZipEntry) -> zipfile.ZipExtFile:
    """Open a member as a stream that raises at EOF if the checksum does not match."""
    info = zipfile.ZipInfo()
    for field in _ZIP_INFO_FIELDS:
        setattr(info, field, entry[field])
    return zipfile.ZipExtFile(_open_compressed_data(archive, entry), "r", info)


def open_inner_archive(archive: BinaryIO, entry: ZipEntry) -> BinaryIO:
    """Open a nested zip. If it is itself compressed, seeking decompresses the skipped bytes."""
    if entry["compress_type"] == zipfile.ZIP_STORED:
        return _open_compressed_data(archive, entry)
    return io.BufferedReader(
        _ByteRangeReader(open_member(archive, entry), 0, entry["file_size"])
    )


def lines(member: zipfile.ZipExtFile, encoding: str) -> Iterator[list[pa.Array]]:
    """Yield the lines of a text file as single-column batches."""
    text = io.TextIOWrapper(member, encoding)
    while block := text.read(_BLOCK_BYTES) + text.readline():
        yield [pc.split_pattern(pa.array([block.removesuffix("\n")]), "\n").flatten()]


def header(member: zipfile.ZipExtFile, delimiter: str, encoding: str) -> list[str]:
    """Return the column names of a CSV file, normalized with :func:`header_key`."""
    return _read_header(_open_csv_text(member, encoding), delimiter)


def csv_columns(
    member: zipfile.ZipExtFile, columns: Sequence[str], delimiter: str, encoding: str
) -> Iterator[list[pa.Array]]:
    """Yield the requested CSV columns in batches. Missing columns and empty fields are null."""
    text = _open_csv_text(member, encoding)
    keys = _read_header(text, delimiter)
    for block in _iter_record_blocks(text, delimiter):
        table = _parse_csv_block(block, len(keys), delimiter)
        nulls = pa.nulls(len(table), pa.string())
        yield [
            table[keys.index(k)] if k in keys else nulls
            for k in map(header_key, columns)
        ]


class _ByteRangeReader(io.RawIOBase):
    """A file-like view of a byte range. Seeks are lazy: only reading an uncached block does I/O."""

    def __init__(self, file: BinaryIO, start: int, size: int) -> None:
        def read_block(index: int) -> memoryview:
            file.seek(start + index * _BLOCK_BYTES)
            return memoryview(file.read(min(_BLOCK_BYTES, size - index * _BLOCK_BYTES)))

        self._block = lru_cache(2)(read_block)
        self._size = size
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = max((0, self._at, self._size)[whence] + offset, 0)
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        block_index, offset = divmod(min(self._at, self._size), _BLOCK_BYTES)
        data = self._block(block_index)[offset : offset + len(buffer)]
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


def _open_compressed_data(archive: BinaryIO, entry: ZipEntry) -> BinaryIO:
    archive.seek(entry["header_offset"])
    signature, *lengths = struct.unpack(
        _LOCAL_HEADER_FORMAT, archive.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    )
    if signature != b"PK\x03\x04" or entry["flag_bits"] & 1:
        raise zipfile.BadZipFile(
            f"the member {entry['filename']} is damaged or encrypted"
        )
    start = archive.tell() + sum(lengths)
    return io.BufferedReader(_ByteRangeReader(archive, start, entry["compress_size"]))


def _open_csv_text(member: zipfile.ZipExtFile, encoding: str) -> TextIO:
    csv.field_size_limit(sys.maxsize)
    if member.peek(3).startswith(codecs.BOM_UTF8):
        member.read(3)
    return io.TextIOWrapper(member, encoding, newline="")


def _read_header(text: TextIO, delimiter: str) -> list[str]:
    records = filter(None, csv.reader(iter(text.readline, ""), delimiter=delimiter))
    return list(map(header_key, next(records, [])))


def _iter_record_blocks(text: TextIO, delimiter: str) -> Iterator[str]:
    """Yield blocks split at unquoted line breaks. A block grows to fit a record of any length."""
    sep = re.escape(delimiter)
    field_pattern = rf'(?:"[^"]*+")*+(?!")[^{sep}\r\n]*+'
    records_re = re.compile(rf"(?:{field_pattern}(?:{sep}{field_pattern})*+[\r\n])*+")
    buffer = ""
    while chunk := text.read(max(_BLOCK_BYTES, len(buffer))):
        buffer += chunk
        if (
            end := ('"' not in buffer and buffer.rfind("\n") + 1)
            or records_re.match(buffer).end()
        ):
            yield buffer[:end]
        buffer = buffer[end:]
    if buffer:
        yield buffer


def _parse_csv_block(block: str, n_columns: int, delimiter: str) -> pa.Table:
    """Parse a CSV block. Arrow rejects ragged rows, so on failure pad or truncate and retry."""

    def parse_with_arrow(text: str) -> pa.Table:
        # Prepend an empty line so Arrow does not strip a byte order mark from the first field.
        data = f"\n{text}".encode()
        return arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(data)
            ),
            arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, "string"),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )

    names = list(map(str, range(n_columns)))
    try:
        return parse_with_arrow(block)
    except pa.ArrowInvalid:
        raw_rows = filter(
            None, csv.reader(io.StringIO(block, newline=""), delimiter=delimiter)
        )
        normalized_csv = io.StringIO()
        writer = csv.writer(normalized_csv, delimiter=delimiter, quoting=csv.QUOTE_ALL)
        writer.writerows((row + [""] * n_columns)[:n_columns] for row in raw_rows)
        return parse_with_arrow(normalized_csv.getvalue())
