"""Convert legacy ARC web archives to WARC, and read WARC records.

An ARC file opens with a version block; its version says how many fields a
record's header line has.  The last field declares the record's length, so any
bytes may follow.  What WARC asks for beyond that is made from the record: an
identifier from its place and content, the timestamp in ISO form, the type from
the kind of content, and SHA-1 digests.  Captures with equal payloads keep it
once: the latest is the response and the others are revisits that refer to it.

Archives are read as whole files, of up to 2 GB each, one record in memory at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.session import new_subdir, shared_dir, stored

#: Fields of a record's header line by archive version; URL, address, date, type and length are in both.
ARC_FIELDS = {1: 5, 2: 10}
BATCH_BYTES = 8 << 20
CRLF = "\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def opened(content: bytes) -> BinaryIO:
    """The bytes of an archive, unpacked while they are read if it is compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _arc_header(line: bytes, fields: int) -> tuple[str, str, str, str, int] | None:
    """URL, address, date, type and length of a header line, or None if it is none."""
    parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", fields - 1)
    if len(parts) < fields or not parts[-1].isdigit() or not parts[2].isdigit():
        return None
    return parts[0], parts[1], parts[2].ljust(14, "0")[:14], parts[3], int(parts[-1])


def arc_records(file: BinaryIO) -> Iterator[dict]:
    """The records of one ARC file after its version block.

    Lines where a header is expected but none is found are skipped.  A record
    that ends before its declared length is marked as truncated.
    """
    fields = ARC_FIELDS[1]
    while line := file.readline():
        header = _arc_header(line, fields) or _arc_header(line, ARC_FIELDS[1])
        if header is None:
            continue
        url, address, date, kind, length = header
        body = file.read(length)
        if url.startswith("filedesc:"):
            version = body.split(b" ", 1)[0]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
            continue
        head, payload = b"", body
        if body.startswith(b"HTTP/"):
            head, gap, payload = body.partition(b"\r\n\r\n")
            head += gap
        yield {
            "target_uri": url, "ip_address": address, "date": date, "media_type": kind, "http_head": head,
            "payload": payload, "truncated": len(body) < length,
        }


def _batches(records: Callable[[pd.Series, pd.Series], Iterator[dict]], columns: list[str]):
    def run(files: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in files:
            for record in records(batch["path"], batch["content"]):
                rows.append([record[c] for c in columns])
                size += 200 + sum(len(x) for x in rows[-1] if isinstance(x, bytes))
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


def _numbered(http_head: bytes, field: str) -> int | None:
    """The number in an HTTP header field; None if there is none of up to 64 bits."""
    found = re.search(rb"^" + re.escape(field.encode()) + rb":[ \t]*(-?[0-9]{1,19})[ \t]*\r?$", http_head, re.IGNORECASE | re.MULTILINE)
    number = int(found[1]) if found else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _captures(order_field: str | None) -> Callable[[pd.Series, pd.Series], Iterator[dict]]:
    def captures(paths: pd.Series, contents: pd.Series) -> Iterator[dict]:
        for path, content in zip(paths, contents):
            name = path.rsplit("/", 1)[-1]
            for number, record in enumerate(arc_records(opened(content))):
                digest = sha1_base32(record["payload"])
                yield record | {
                    "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {number} {record['target_uri']} {digest}")),
                    "digest": digest, "length": len(record["payload"]),
                    "nth": order_field and _numbered(record["http_head"], order_field),
                }

    return captures


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _warc_value() -> Column:
    """A whole WARC record with the two line ends after it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.length("http_head") > 0
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    iso = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    lines = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), iso),
        F.concat(F.lit("WARC-Target-URI: "), "target_uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip_address"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("length").cast("string")),
        F.when(F.col("truncated"), "WARC-Truncated: unspecified"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), "refers_to", F.lit(">")),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("media_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(F.concat(lines, F.lit(CRLF * 2)).cast("binary"), block, F.lit(CRLF * 2).cast("binary"))


def _compressed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every record as a gzip member of its own, so that readers can begin at any of them; several to a row."""
    for batch in batches:
        members, size = [], 0
        for record in batch["value"]:
            members.append(gzip.compress(record, 6, mtime=0))
            size += len(members[-1])
            if size > BATCH_BYTES:
                yield pd.DataFrame({"value": [b"".join(members)]})
                members, size = [], 0
        if members:
            yield pd.DataFrame({"value": [b"".join(members)]})


def convert_arc(spark: SparkSession, arc_path: str, out: str | None = None, order_field: str | None = None) -> str:
    """Convert all ARC files at ``arc_path`` to compressed WARC files in a new folder, whose path is returned.

    Of captures with equal payloads (empty ones too) the latest becomes the
    response, with ties going to the greater URL and identifier; the others
    become revisits, which hold the HTTP head alone.  Dates have whole seconds;
    where a crawler has numbered its captures in an HTTP header field, name it as
    ``order_field``, and the greatest number is the latest (those without one come first).  Only digests and identifiers
    are compared between files; the payloads go straight from file to file.
    """
    out = out or new_subdir(shared_dir(spark), "warc")
    found = stored(
        _files(spark, arc_path).mapInPandas(
            _batches(_captures(order_field), ["record_id", "digest", "nth", "date", "target_uri"]),
            "record_id string, digest string, nth long, date string, target_uri string",
        ),
        "captures",
    )
    latest = found.groupBy("digest").agg(
        F.max(F.struct("nth", "date", "target_uri", "record_id")).alias("latest"), F.count("*").alias("n")
    ).filter("n > 1").select("digest", F.col("latest.record_id").alias("refers_to"))
    revisits = stored(
        found.join(latest, "digest").filter("record_id <> refers_to").select("record_id", "refers_to"), "revisits"
    )
    columns = {
        "record_id": "string", "digest": "string", "length": "long", "date": "string", "target_uri": "string",
        "ip_address": "string", "media_type": "string", "http_head": "binary", "payload": "binary", "truncated": "boolean",
    }
    captures = _files(spark, arc_path).mapInPandas(
        _batches(_captures(None), list(columns)), ", ".join(f"{c} {t}" for c, t in columns.items())
    )
    # Rows end with an empty member, whose bytes are these characters in the encoding named.
    captures.join(revisits, "record_id", "left").select(_warc_value().alias("value")).mapInPandas(_compressed, "value binary").select(
        F.col("value").cast("string")
    ).write.option("encoding", "ISO-8859-1").option("lineSep", gzip.compress(b"", mtime=0).decode("latin-1")).text(out)
    return out


def warc_records(file: BinaryIO) -> Iterator[dict]:
    """Header fields (lower-cased names), HTTP head and payload of each record of a WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        head, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            head, gap, payload = block.partition(b"\r\n\r\n")
            head += gap
        yield {"fields": fields, "http_head": head, "payload": payload}


def _bare(identifier: str | None) -> str | None:
    return identifier and identifier.removeprefix("<urn:uuid:").removesuffix(">")


def _read_back(paths: pd.Series, contents: pd.Series) -> Iterator[dict]:
    for content in contents:
        for record in warc_records(opened(content)):
            fields, whole = record["fields"], record["fields"]["warc-type"] != "revisit"
            yield {
                "record_id": _bare(fields["warc-record-id"]), "record_type": fields["warc-type"], "date": fields["warc-date"],
                "target_uri": fields.get("warc-target-uri"), "refers_to": _bare(fields.get("warc-refers-to")),
                "http_head": record["http_head"].decode("utf-8", "replace"),
                "payload_bytes": len(record["payload"]) if whole else int(fields["warc-payload-length"]),
                "payload_digest": sha1_base32(record["payload"]) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
                "payload": record["payload"] if whole else None,
            }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per WARC record at ``path``; ``payload`` is null for revisits and left out without ``payloads``.

    Sizes and digests of responses are taken from what was read; revisits tell those of the payload they refer to.
    """
    columns = {
        "record_id": "string", "record_type": "string", "date": "string", "target_uri": "string", "refers_to": "string",
        "http_head": "string", "payload_bytes": "long", "payload_digest": "string",
    } | ({"payload": "binary"} if payloads else {})
    return _files(spark, path).mapInPandas(_batches(_read_back, list(columns)), ", ".join(f"{c} {t}" for c, t in columns.items()))
