"""WARC archives: write them, read them back, and assemble each capture's records.

Spark's text files do the storage: a WARC record ends with two line breaks, so a text file
with that line separator is an archive, and every executor reads and writes its own files.
A capture is a response with the request that led to it and metadata about the fetch; these
records name the response they belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"

# What the standard calls a revisit whose payload has the digest of an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Responses with shorter payloads are stored again rather than as a revisit.
MIN_REVISIT_BYTES = 100

RECORD = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes long, http_head string, payload binary")


def mark_revisits(responses: DataFrame, key: str, payload: str = "payload", min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``first_key`` to ``responses``.

    Of the rows with equal payloads of at least ``min_bytes`` bytes, those with the smallest
    ``key`` are a ``response``; the others are a ``revisit`` of ``first_key``. Null payloads
    count as empty, and a row with a null key revisits nothing. Added columns replace input
    columns of their name.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = responses.drop("record_type", "first_key").withColumn("payload_digest", F.sha2(text, 256))
    repeated = rows.where(F.octet_length(text) >= min_bytes).groupBy(F.col("payload_digest").alias("_d")) \
        .agg(F.min(key).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    later = F.coalesce(F.col(key) > F.col("_first"), F.lit(False))
    return rows.join(repeated, F.col("payload_digest") == F.col("_d"), "left") \
        .withColumn("record_type", F.when(later, "revisit").otherwise("response")) \
        .withColumn("first_key", F.when(later, F.col("_first"))).drop("_d", "_first")


def http_response(payload: Column, with_body: Column) -> Column:
    """The HTTP message of a page; a revisit keeps the head alone, which still tells the length."""
    body = F.coalesce(payload, F.lit(""))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit(END))
    return F.concat(head, F.when(with_body, body).otherwise(""))


def write_archive(records: DataFrame, folder: str) -> None:
    """Write ``records`` as gzip-compressed WARC files, one for each partition.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``concurrent_to``,
    ``refers_to``, ``payload_digest`` and ``block``, all strings. The time of writing is the
    date of all records. Null fields are left out, and line breaks within them become spaces;
    a null block is empty. Further columns are not stored.
    """
    block = F.coalesce("block", F.lit(""))
    names = {"record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "concurrent_to": "WARC-Concurrent-To",
             "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
    marks = {"record_id": ("<", ">"), "concurrent_to": ("<", ">"), "refers_to": ("<", ">"), "payload_digest": ("sha256:", "")}
    fields = [F.concat(F.lit(f"{name}: {marks.get(c, ('', ''))[0]}"), F.translate(F.col(c), "\r\n", "  "), F.lit(marks.get(c, ("", ""))[1]))
              for c, name in names.items()]
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    profile = F.when(F.col("record_type") == "revisit", F.lit(f"WARC-Profile: {REVISIT_PROFILE}"))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.col("record_type")),
                       F.concat(F.lit("WARC-Date: "), now), profile, *fields,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    records.select(F.concat(head, F.lit(END), block).alias("value")) \
        .write.option("lineSep", END).option("compression", "gzip").text(folder)


def _fields(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def parse_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Fields and block of each record, from the pieces between double line breaks of each file.

    A block may hold double line breaks itself, so its Content-Length decides where it
    ends. A record cut off by the end of its file comes as far as it goes.
    """
    file, fields, parts, have, length = None, None, [], 0, 0
    for name, piece in pieces:
        if name != file:
            if fields is not None:
                yield fields, b"".join(parts)[:length]
            file, fields = name, None
        if fields is None:
            head = piece.lstrip(b"\r\n")
            if not head:
                continue
            fields, parts, have = _fields(head), [], 0
            size = fields.get("content-length", ["0"])[0]
            length = int(size) if size.isdecimal() else 0
        else:
            parts += [piece, END.encode()]
            have += len(piece) + len(END)
        if have >= length:
            yield fields, b"".join(parts)[:length]
            fields = None
    if fields is not None:
        yield fields, b"".join(parts)[:length]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 3 + [pa.list_(pa.string())] + [pa.string()] * 2 + [pa.int64(), pa.string(), pa.binary()]
    pieces = ((f, v) for b in batches for f, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    rows, held = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for fields, block in parse_records(pieces):
        one = lambda name: fields.get(name, [None])[0]
        bare = lambda value: value and value.strip("<>")
        kind, head, payload = one("warc-type"), None, block
        if block.startswith(b"HTTP/") or kind == "request":
            start, _, payload = block.partition(END.encode())
            head = start.decode("utf-8", "replace")
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if kind == "revisit":
            digest = (one("warc-payload-digest") or "").rpartition(":")[2] or None
            told = _fields((head or "").encode()).get("content-length", [""])[0]
            payload, size = None, int(told) if told.isdecimal() else None
        rows.append((bare(one("warc-record-id")), kind, one("warc-target-uri"),
                     [bare(x) for x in fields.get("warc-concurrent-to", [])], bare(one("warc-refers-to")), digest, size, head, payload))
        held += len(block)
        if held > 8 << 20 or len(rows) == 5000:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all gzip-compressed WARC files in ``folder``, with the columns of ``RECORD``.

    ``payload`` is the body of an HTTP message, or the whole block of other records. Its
    digest (bare SHA-256) and size are measured; a revisit stores no payload, so its record
    tells them. Identifiers come without angle brackets.
    """
    pieces = spark.read.option("lineSep", END).text(folder)
    return pieces.select(F.input_file_name().alias("file"), F.col("value").cast("binary")).mapInArrow(_read, RECORD)


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    ``capture_id`` is the identifier of the response or revisit; requests and metadata join
    it through ``concurrent_to``. Each struct holds a record (without its payload if
    ``payloads`` is false). Where several records claim one place, the smallest identifier
    has it and ``n_records`` tells how many there were. A capture without a request,
    response or metadata has null there; records that name no capture are left out.
    """
    columns = [c for c in records.columns if payloads or c not in ("payload", "http_head")]
    is_response = F.col("record_type").isin("response", "revisit")
    capture = F.when(is_response, F.array("record_id")).otherwise(F.col("concurrent_to"))
    named = records.select(F.explode(F.array_distinct(capture)).alias("capture_id"), *columns).where("capture_id is not null")
    record = F.struct(*columns)
    place = lambda kind: F.min_by(F.when(kind, record), F.when(kind, F.col("record_id")))
    return named.groupBy("capture_id").agg(
        place(F.col("record_type") == "request").alias("request"), place(is_response).alias("response"),
        place(F.col("record_type") == "metadata").alias("metadata"), F.count("*").alias("n_records"))
