"""Converts legacy ARC web archives to WARC, and reads and writes WARC files.

An ARC file begins with a block that states its version and names the fields of every later
header line; each record's content has the length that its header line declares. The
conversion gives each record what a WARC record needs: an identifier derived from its place
in the archive, an ISO timestamp, a type, and SHA-1 digests.

Archives are written and read with Spark's own file formats, on any file system that Spark
reaches, compressed with gzip or not. One task reads one archive file, which may have up to 2 GB (Spark's
limit for binary files). Writing never moves records: each partition becomes one archive or a few.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize

# Records in one written WARC file, at most; files then stay small enough for one task.
RECORDS_PER_FILE = 4_000

RECORD = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "ip_address string, content_type string, payload_digest string, payload_bytes bigint, "
          "http_header binary, payload binary")
_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]


def digest(content: bytes) -> str:
    """A SHA-1 digest in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with its empty line, and the payload. Content without an HTTP header is
    all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, gap, payload = block.partition(b"\r\n\r\n")
    return header + gap, payload


def arc_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of each record after the version block.

    Field names come from the version block, so both versions (5 and 10 fields) are read
    alike. A URL with spaces is put together again. A record that is cut off ends the archive
    with an error, as its declared length can't be met.
    """
    line, _, rest = archive.partition(b"\n")
    if not line.startswith(b"filedesc://"):
        raise ValueError("an ARC file begins with a filedesc:// line")
    start = len(line) + 1
    end = start + int(line.split()[-1])
    names = archive[start:end].decode("latin-1").splitlines()[1].split()
    while end < len(archive):
        if archive[end:end + 1] in b"\r\n":
            end += 1
            continue
        stop = archive.find(b"\n", end)
        values = archive[end:stop].decode("utf-8", "replace").rstrip("\r").split(" ")
        extra = len(values) - len(names)
        fields = dict(zip(names, [" ".join(values[:extra + 1]), *values[extra + 1:]]))
        length = int(fields["Archive-length"])
        content = archive[stop + 1:stop + 1 + length]
        if len(content) < length:
            raise ValueError(f"record at {end} declares {length} bytes and has {len(content)}")
        yield end, fields, content
        end = stop + 1 + length


def warc_fields(archive_name: str, offset: int, fields: dict[str, str], content: bytes) -> tuple:
    """What a WARC record needs, from an ARC record (in the order of ``RECORD``)."""
    header, payload = split_http(content)
    stamp = fields["Archive-date"].ljust(14, "0")
    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
    made = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive_name}#{offset}")
    kind = "application/http; msgtype=response" if header else fields["Content-type"]
    return (f"<urn:uuid:{made}>", "response" if header else "resource", None, fields["URL"], date,
            fields["IP-address"], kind, digest(payload), len(payload), header, payload)


def _files(spark: SparkSession, folder: str, read: Callable[[str, bytes], Iterator[tuple]]) -> DataFrame:
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files["name"], files["content"]):
                rows, size = [], 0
                for row in read(name, gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=_COLUMNS)

    name = F.regexp_extract("path", "[^/]*$", 0)
    return (spark.read.format("binaryFile").load(folder).filter("length > 0")
            .select(name.alias("name"), "content").mapInPandas(records, RECORD))


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder of ARC files as the WARC record that it becomes. A folder without
    files gives no records."""
    return _files(spark, folder, lambda name, content: (
        warc_fields(name, *record) for record in arc_records(content)))


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """``records`` with repeated payloads turned into revisits.

    Of records whose equal payloads have at least ``least_bytes``, the one with the smallest
    ``order`` (nulls first) stays as it is; the others refer to it and lose their payload. Digest and
    size of the payload stay. Equal orders go by the smaller record id.

    Which records repeat is found from digests and ids alone and written as a small table first. Spark
    knows its size and need not shuffle payloads as long as it can be broadcast.
    """
    marks = records.filter(F.col("payload_bytes") >= least_bytes).select(
        "payload_digest", "record_id", F.struct(order.alias("order"), F.col("record_id")).alias("place"))
    firsts = (marks.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("payload_digest", F.col("first.record_id").alias("_first")))
    repeats = materialize(marks.select("payload_digest", "record_id").join(firsts, "payload_digest")
                          .filter("record_id <> _first").select("record_id", "_first"))
    is_revisit = F.col("_first").isNotNull()
    return records.join(repeats, "record_id", "left").select(
        *[c for c in _COLUMNS if c not in ("record_type", "refers_to", "payload")],
        F.when(is_revisit, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(is_revisit, F.col("_first")).otherwise(F.col("refers_to")).alias("refers_to"),
        F.when(is_revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload")).select(*_COLUMNS)


def write_warc(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes ``records`` as WARC 1.1 files, compressed with gzip, to a new folder. Null fields are left out.

    The blank lines that end every record serve as the text format's line separator, so
    Spark's own writer makes the files.
    """

    @F.pandas_udf("binary")
    def record(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([_warc_record(row) for row in rows.itertuples(index=False)], dtype=object)

    (records.select(record(F.struct(*_COLUMNS)).cast("string")).write
     .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(folder))


def _warc_record(row) -> bytes:
    block = (row.http_header or b"") + (row.payload or b"")
    fields = {
        "WARC-Type": row.record_type, "WARC-Record-ID": row.record_id, "WARC-Date": row.date,
        "WARC-Target-URI": row.target_uri, "WARC-IP-Address": row.ip_address,
        "WARC-Refers-To": row.refers_to,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                        if row.record_type == "revisit" else None,
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        # The size of the full payload, which a revisit record no longer holds.
        "WARC-Payload-Length": row.payload_bytes,
        "Content-Type": row.content_type, "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items()
                    if value is not None and value == value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def warc_records(_name: str, archive: bytes) -> Iterator[tuple]:
    """The records of a WARC file, by their declared lengths (in the order of ``RECORD``)."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, length = end + 4, int(fields["Content-Length"])
        header, payload = split_http(archive[start:start + length])
        if len(header) + len(payload) < length:
            raise ValueError(f"record at {at} is cut off")
        revisit = fields["WARC-Type"] == "revisit"
        yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
               fields.get("WARC-Target-URI"), fields["WARC-Date"], fields.get("WARC-IP-Address"),
               fields.get("Content-Type"), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               int(fields.get("WARC-Payload-Length", len(payload))), header, None if revisit else payload)
        at = start + length + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder of WARC files. A folder without files gives no records."""
    return _files(spark, folder, warc_records)
