"""Decoding a folder of spreadsheet workbooks into the sparse cell table.

A workbook is a zip archive of XML parts: the sheet list, the shared strings and one part per
sheet. Spark reads the files (``binaryFile``) and a first pass takes them apart without unpacking
anything. The sheets, each with the shared strings, then spread over the cluster, so one
large workbook is decoded by several tasks and every sheet once. Cells are streamed out of a
sheet, whatever its size, without building it in memory.

Both kinds of Open XML are read, transitional and strict; they differ in their namespaces.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.materialize import materialize

CELL_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("num", T.DoubleType()),
])
WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"

# Cells handed on at a time, so that a large workbook is never held whole.
CELLS_AT_ONCE = 50_000

_REF = re.compile(r"([A-Z]+)([0-9]+)")
_PART_HEAD = struct.Struct("<HI")

# What the decoder raises for files that are damaged or no workbooks.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, ET.ParseError, NotImplementedError,
              RuntimeError, ValueError, LookupError, OSError)


def column_number(letters: str) -> int:
    """Excel column letters as a number from 1 (A = 1, Z = 26, AA = 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def print_number(value: float) -> str:
    """A number as a sheet shows it by default: 2 for 2.0, 150.5, 1.1."""
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return repr(value)


def _named(node: ET.Element, name: str) -> Iterator[ET.Element]:
    """The elements called ``name`` in ``node``, in whatever namespace."""
    return (e for e in node.iter() if e.tag.endswith(f"}}{name}"))


def _text(node: ET.Element) -> str:
    """The text of a string, without the reading aids (phonetic runs) beside it."""
    aids = {t for aid in _named(node, "rPh") for t in _named(aid, "t")}
    return "".join(t.text or "" for t in _named(node, "t") if t not in aids)


def _packed_part(archive: zipfile.ZipFile, content: bytes, name: str) -> bytes:
    """A part as it lies in the archive, after its kind of compression and its checksum."""
    info = archive.getinfo(name)
    lengths = struct.unpack_from("<HH", content, info.header_offset + 26)
    start = info.header_offset + 30 + sum(lengths)
    return _PART_HEAD.pack(info.compress_type, info.CRC) + content[start:start + info.compress_size]


def _unpacked(part: bytes) -> Iterator[bytes]:
    """The content of a packed part, bit by bit. Raises one of ``UNREADABLE`` if it is damaged."""
    kind, wanted = _PART_HEAD.unpack_from(part)
    if kind not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise NotImplementedError(f"compression {kind}")
    unpack = zlib.decompressobj(-15)
    checksum = 0
    for start in range(_PART_HEAD.size, len(part), 1 << 16):
        piece = part[start:start + (1 << 16)]
        piece = piece if kind == zipfile.ZIP_STORED else unpack.decompress(piece)
        checksum = zlib.crc32(piece, checksum)
        yield piece
    if checksum != wanted:
        raise ValueError("a part does not match its checksum")


def _elements(pieces: Iterable[bytes], *events: str) -> Iterator[tuple[str, ET.Element]]:
    parser = ET.XMLPullParser(events)
    for piece in pieces:
        parser.feed(piece)
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


def _shared_strings(part: bytes | None) -> list[str]:
    out = []
    for _, node in _elements(_unpacked(part), "end") if part else ():
        if node.tag.endswith("}si"):
            out.append(_text(node))
            node.clear()
    return out


def _sheet_parts(archive: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    relations = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in _named(relations, "Relationship")}
    for sheet in _named(ET.fromstring(archive.read("xl/workbook.xml")), "sheet"):
        target = targets.get(next((v for k, v in sheet.attrib.items() if k.endswith("}id")), None))
        if target is not None:
            yield sheet.get("name"), target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _cell_value(c: ET.Element, strings: list[str]) -> tuple[str | None, float | None]:
    kind = c.get("t", "n")
    v = next(_named(c, "v"), None)
    if kind == "inlineStr":
        node = next(_named(c, "is"), None)
        text = None if node is None else _text(node)
        return (text or None), None
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        i = int(v.text)
        return (strings[i] if 0 <= i < len(strings) else None), None
    if kind in ("str", "b"):
        text = v.text if kind == "str" else ("TRUE" if v.text == "1" else "FALSE")
        return (text or None), None
    if kind == "e":
        return None, None
    try:
        num = float(v.text)
    except ValueError:
        return v.text, None
    return print_number(num), num


def _sheet_cells(part: bytes, strings: list[str]) -> Iterator[tuple]:
    """(row, column, text, number) of every non-empty cell. A row or cell that names no
    position follows the one before it."""
    row = column = 0
    for event, node in _elements(_unpacked(part), "start", "end"):
        if node.tag.endswith("}row"):
            if event == "start":
                row, column = int(node.get("r") or row + 1), 0
            else:
                node.clear()
        elif node.tag.endswith("}c") and event == "end":
            place = _REF.fullmatch(node.get("r") or "")
            column = column_number(place.group(1)) if place else column + 1
            text, num = _cell_value(node, strings)
            if text is not None:
                yield int(place.group(2)) if place else row, column, text, num
            node.clear()


def _take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per sheet of each file, and one without a sheet that says why a file can't be taken apart, if so."""
    for files in batches:
        for workbook_id, content in zip(files["workbook_id"], files["content"]):
            rows = [(workbook_id, None, None, None, None if content is not None else "no content")]
            try:
                if content is not None:
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        has_strings = "xl/sharedStrings.xml" in archive.namelist()
                        strings = _packed_part(archive, content, "xl/sharedStrings.xml") if has_strings else None
                        rows += [(workbook_id, sheet, _packed_part(archive, content, path), strings, None)
                                 for sheet, path in _sheet_parts(archive)]
            except UNREADABLE as error:
                rows = [(workbook_id, None, None, None, f"{type(error).__name__}: {error}")]
            yield pd.DataFrame(rows, columns=["workbook_id", "sheet", "part", "strings", "problem"])


def _decode_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of each sheet, and the rows without a sheet as they are. Where a sheet is damaged, one more such row."""
    columns = [*CELL_SCHEMA.names, "problem"]
    for sheets in batches:
        for workbook_id, sheet, part, strings, problem in sheets.itertuples(index=False):
            if sheet is not None:
                try:
                    cells = _sheet_cells(part, _shared_strings(strings))
                    while rows := list(islice(cells, CELLS_AT_ONCE)):
                        yield pd.DataFrame([(workbook_id, sheet, *row, None) for row in rows], columns=columns)
                    continue
                except UNREADABLE as error:
                    problem = f"{type(error).__name__}: {error}"
            yield pd.DataFrame([(workbook_id, None, None, None, None, None, problem)], columns=columns)


class DecodedFiles(NamedTuple):
    """``cells`` of all files that could be decoded whole, and ``files`` (workbook_id, problem) with a row for
    each file, where ``problem`` says why it couldn't, or is null."""

    cells: DataFrame
    files: DataFrame


def decode_files(files: DataFrame) -> DecodedFiles:
    """Decodes every file in ``files`` (workbook_id, content), whatever its name. A damaged file gives no cells, not
    some: all that can be decoded is written once, then the damaged files' cells are left out."""
    spark = files.sparkSession
    parts = files.select("workbook_id", "content").mapInPandas(
        _take_apart, "workbook_id string, sheet string, part binary, strings binary, problem string")
    # A fixed number, as adaptive execution would merge partitions that are small only while packed.
    spread = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "workbook_id", "sheet")
    decoded = materialize(spread.mapInPandas(
        _decode_sheets, T.StructType([*CELL_SCHEMA.fields, T.StructField("problem", T.StringType())])))
    state = decoded.filter("sheet IS NULL").groupBy("workbook_id").agg(F.max("problem").alias("problem"))
    damaged = state.filter("problem IS NOT NULL").select("workbook_id")
    cells = decoded.filter("sheet IS NOT NULL").drop("problem").join(damaged, "workbook_id", "left_anti")
    return DecodedFiles(cells, state)


def decode_folder(spark: SparkSession, folder: str, glob: str = WORKBOOK_GLOB) -> DecodedFiles:
    """Decodes every workbook under ``folder`` (recursively) whose file name matches ``glob``. ``workbook_id`` is the
    file's URI. Spark reads no files of zero bytes, so those are not named."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return decode_files(files.select(F.col("path").alias("workbook_id"), "content"))


def workbook_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The upload folder's files with name, modification time and size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("workbook_id"),
                        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.col("modificationTime").alias("modification_time"), "length")
