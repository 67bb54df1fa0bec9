"""Conversion of legacy ARC crawl archives to WARC archives, and reading of both.

An ARC archive begins with a version block, which says how many fields the header line
of each record has (five in version 1, ten in version 2); the last one declares the
length of the record's content. WARC records get what ARC lacks: a type, an identifier
derived from the archive's name and the record's place in it, an ISO timestamp and
digests. Of captures with equal payloads one stays a response and the others become
revisit records, which keep their HTTP header and refer to it.

Archives are read one to a task, record by record, whether or not they are compressed;
writing keeps them small (RECORDS_PER_ARCHIVE).
"""

from __future__ import annotations

import gzip
import re
from base64 import b16encode, b32decode, b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BufferedReader, BytesIO
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.arrays import slices
from paddock.llm.lookups import look_up
from paddock.llm.tables import stored

#: Fields of a record's header line, by version of the archive.
ARC_FIELDS = {1: "url ip date type length".split(),
              2: "url ip date type result checksum location offset filename length".split()}
RECORDS_PER_ARCHIVE = 2000
#: Payloads below this many bytes are always kept, as a revisit record would save nothing.
LEAST_REVISITED = 1000
BATCH_BYTES = 8_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("record_id string, kind string, url string, ip string, captured string, media_type string, http_header string, "
           "payload_bytes long, payload_digest string, truncated boolean")
REVISITED = "refers_to string, refers_to_url string, refers_to_captured string"
RECORD = "record_id string, kind string, url string, captured string, refers_to string, http_header string, payload_bytes long, payload_digest string, intact boolean"


def _opened(content: bytes) -> BufferedReader:
    plain = BytesIO(content)
    return BufferedReader(gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain, 1 << 16)


def iso_time(date: str) -> str:
    """ISO form of an ARC date: up to 14 digits from the year down; missing parts are the lowest possible."""
    digits = re.sub(r"\D", "", date)[:14]
    whole = digits + "00000101000000"[len(digits):] if len(digits) >= 4 else "19700101000000"
    return f"{whole[:4]}-{whole[4:6]}-{whole[6:8]}T{whole[8:10]}:{whole[10:12]}:{whole[12:14]}Z"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its empty line, and payload; content that is no HTTP response is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(content.find(mark), len(mark)) for mark in (b"\r\n\r\n", b"\n\n")]
    end = min((at + size for at, size in ends if at >= 0), default=len(content))
    return content[:end], content[end:]


def arc_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, content and place of every record of an ARC archive, the version block included."""
    stream, place, fields = _opened(content), 0, None
    while line := stream.readline():
        start, place = place, place + len(line)
        if not line.strip():
            continue
        length = line.rsplit(b" ", 1)[-1].strip()
        if not length.isdigit():
            raise ValueError(f"{name}: no record header at byte {start}")
        block = stream.read(int(length))
        place += len(block)
        if fields is None or line.startswith(b"filedesc://"):
            version = block.split(maxsplit=1)[0] if line.startswith(b"filedesc://") and block.strip() else b""
            if version not in (b"1", b"2"):
                raise ValueError(f"{name}: no version block of a known ARC version")
            fields = ARC_FIELDS[int(version)]
        # A url may hold spaces, so the other fields are counted from the end.
        values = line.decode("utf-8", "replace").strip().rsplit(" ", len(fields) - 1)
        if len(values) < len(fields):
            raise ValueError(f"{name}: too few fields at byte {start}")
        yield dict(zip(fields, values)), block, start


def _kind(url: str, content: bytes) -> str:
    if url.startswith("filedesc://"):
        return "warcinfo"
    return "response" if content.startswith(b"HTTP/") else "resource"


def _captures(name: str, content: bytes) -> Iterator[tuple]:
    for fields, block, place in arc_records(name, content):
        header, payload = split_http(block)
        yield (f"urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{place}')}", _kind(fields["url"], block), fields["url"], fields["ip"],
               iso_time(fields["date"]), fields["type"], header.decode("latin-1"), len(payload), sha1(payload).hexdigest(),
               len(block) < int(fields["length"]), payload)


def warc_record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without the two line ends that close it; headers without a value are left out."""
    named = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
             "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def warc_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a WARC archive."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record where one should begin")
        headers = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            headers[field.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _records(name: str, content: bytes) -> Iterator[tuple]:
    for headers, block in warc_records(name, content):
        kind, declared = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
        header, payload = split_http(block) if kind in ("response", "revisit") else (b"", block)
        digest = b16encode(b32decode(declared)).decode().lower() if declared else None
        whole = len(block) == int(headers["content-length"]) and (kind == "revisit" or digest in (None, sha1(payload).hexdigest()))
        yield (headers["warc-record-id"].strip("<>"), kind, headers.get("warc-target-uri"), headers.get("warc-date"),
               headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None, header.decode("latin-1"),
               None if kind == "revisit" else len(payload), digest, whole)


def _read(spark: SparkSession, folder: str, schema: str, parse: Callable[[str, bytes], Iterator[tuple]]) -> DataFrame:
    """The rows that ``parse`` finds in each file; columns beyond those of ``schema`` are left out."""
    empty = spark.createDataFrame([], schema)
    arrow = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[
        f.dataType.simpleString()]) for f in empty.schema])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for row in parse(path.as_py().rsplit("/", 1)[-1], content.as_py()):
                    found.append(row)
                    size += 500 + (len(row[-1]) if len(row) == len(arrow) and isinstance(row[-1], bytes) else 0)
                    if size > BATCH_BYTES:
                        yield _batch(found, arrow)
                        found, size = [], 0
        yield _batch(found, arrow)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(rows, empty.schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def read_arc(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """A row per record of the ARC archives in a folder, with its ``payload`` if asked for.

    ``kind`` is the WARC type that the record will have: response, resource for what is no
    HTTP response, or warcinfo for a version block. ``truncated`` marks a record that
    ends before its declared length. A file that is no ARC archive raises an error.
    """
    return _read(spark, folder, CAPTURE + (", payload binary" if payloads else ""), _captures)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC archives in a folder; ``intact`` says whether length and digest are as declared.

    Only a revisit has ``refers_to``, the record_id of the capture with its payload, and only it has no ``payload_bytes``.
    """
    return _read(spark, folder, RECORD, _records)


def http_field(name: str) -> Column:
    """The value of a field in the column ``http_header``, null if it is absent or empty."""
    found = F.regexp_extract("http_header", rf"(?mi)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "payload")):
        out = []
        for row in part.to_pylist():
            header, payload = row["http_header"].encode("latin-1"), row["payload"]
            revisit = row["refers_to"] is not None
            kind = "revisit" if revisit else row["kind"]
            http = kind in ("response", "revisit")
            headers = {
                "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["captured"],
                "WARC-Filename" if kind == "warcinfo" else "WARC-Target-URI": row["url"].removeprefix("filedesc://"),
                "WARC-IP-Address": row["ip"] if kind != "warcinfo" and re.fullmatch(r"[\d.]{7,}|[\da-fA-F:]{2,}", row["ip"]) else None,
                "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
                "WARC-Profile": PROFILE if revisit else None,
                "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
                "WARC-Refers-To-Target-URI": row["refers_to_url"], "WARC-Refers-To-Date": row["refers_to_captured"],
                "WARC-Truncated": "unspecified" if row["truncated"] else None,
                "Content-Type": "application/http; msgtype=response" if http else row["media_type"]}
            out.append(warc_record(kind, headers, header if revisit else header + payload))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def convert_archives(spark: SparkSession, source: str, target: str, newest: Column | None = None) -> None:
    """Write the records of all ARC archives in ``source`` as WARC archives in the new folder ``target``.

    Of responses with equal payloads of LEAST_REVISITED bytes or more, the one with the highest
    ``newest`` (an expression over the columns of ``read_arc``; by default the latest capture) stays a
    response; equal ones are told apart by record id. The others become revisits of it.
    """
    newest = F.col("captured") if newest is None else newest
    captures = stored(read_arc(spark, source).where((F.col("kind") == "response") & (F.col("payload_bytes") >= LEAST_REVISITED)).select(
        "record_id", "payload_digest", "url", "captured", newest.alias("newest")), "captures")
    originals = captures.groupBy("payload_digest").agg(
        F.max(F.struct(F.col("newest"), F.col("record_id"), F.col("url"), F.col("captured"))).alias("o"), F.count("*").alias("n"))
    originals = stored(originals.where("n > 1").select(
        "payload_digest", F.col("o.record_id").alias("refers_to"), F.col("o.url").alias("refers_to_url"),
        F.col("o.captured").alias("refers_to_captured")), "originals")
    revisits = look_up(captures.select("record_id", "payload_digest"), originals, "payload_digest").where("refers_to <> record_id")
    records = read_arc(spark, source, payloads=True).join(revisits.drop("payload_digest"), "record_id", "left")
    # Each record ends with two line ends, which the text writer adds; bytes pass through it unchanged.
    records.mapInArrow(_converted, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(target)


def captures_with_originals(records: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The captures among the rows of ``read_warc``, revisits with the size of the payload they refer to.

    ``columns`` are expressions over those rows; each is added under its name, and that of the capture
    referred to under its name with ``original_`` before it.
    """
    rows = stored(records.where("kind in ('response', 'revisit', 'resource')").select(
        "record_id", "kind", "refers_to", "payload_bytes", "payload_digest", *[c.alias(n) for n, c in columns.items()]), "records")
    wanted = rows.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    originals = rows.join(wanted, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"),
        *[F.col(n).alias(f"original_{n}") for n in columns])
    return look_up(rows, originals, "refers_to").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
