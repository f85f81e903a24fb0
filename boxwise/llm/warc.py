"""WARC archives with an index of byte ranges, and selective reads through that index.

Every record is a gzip member of its own, so any record can be read alone.
The writer notes file, offset, length, URL and digest of each record; readers
select rows of that index first and then fetch only those byte ranges, in
file order, with neighbouring ranges in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxwise.llm.lookups import look_up
from boxwise.llm.storage import RecordFiles, read_ranges, shuffle_partitions, written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
INDEX_COLUMNS = ("page_id long, url string, digest string, record_type string, refers_to long, "
                 "file string, offset long, length long")
HTTP_END = b"\r\n\r\n"


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Decide for each page whether its record holds the payload or points to an equal one.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the largest ``page_id`` is the response and the others
    revisit it; smaller payloads are always responses.  Null html is an empty
    payload.  Rows repeated with that largest id are all responses; a page
    without an id can only be revisited by nothing, and revisits others.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= min_revisit_bytes
    keepers = written(rows.where(large).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
                      .where("n > 1"), "keepers")
    found = look_up(rows, keepers, "digest", keepers.agg(F.sum("n")).scalar(), spread_by="page_id", needed=large)
    keeper = F.col("found.keeper")
    return found.select("page_id", "url", "payload", "digest",
                        F.when(~F.col("page_id").eqNullSafe(keeper), keeper).alias("refers_to"))


def _headers(fields: list[tuple[str, str]]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in fields)]
    return "\r\n".join(lines).encode() + HTTP_END


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP headers and drops the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}").encode() + HTTP_END
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", url or "about:blank"),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return _headers(fields) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000,
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files; return the index table.

    ``date`` is the capture time that the records state.
    """
    info = gzip.compress(_headers([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                                   ("WARC-Date", date), ("Content-Length", "0")]) + b"\r\n\r\n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = RecordFiles(folder, ".warc.gz", file_bytes, header=info)
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                page_id, url, digest, refers_to = page_id.as_py(), url.as_py(), digest.as_py(), refers_to.as_py()
                record = gzip.compress(warc_record(page_id, url, payload.as_py(), digest, refers_to, date), 5)
                file, offset = files.append(record)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit",
                             refers_to, file, offset, len(record)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 8, INDEX_SCHEMA)],
                schema=INDEX_SCHEMA)
        files.close()

    return written(plan_records(pages, min_revisit_bytes).mapInArrow(write, INDEX_COLUMNS), "warc-index")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and HTTP payload of one record."""
    head, _, rest = record.partition(HTTP_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(HTTP_END)[2]


def read_archives(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Fetch the records that rows of the index select.

    Returns the index row with ``payload_bytes``, ``payload_digest`` (hex
    SHA-1) and, if wanted, ``payload``, all taken from the record's own
    bytes.  Revisits hold no payload: theirs are null.  Raises ValueError if
    a payload does not match the digest its record states, or if a record
    does not refer to the one that the index names.
    """
    columns = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    kept = ["page_id", "record_type", "refers_to"]
    if with_payload:
        columns += ", payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, refers, *where = (batch.column(n).to_pylist() for n in ("page_id", "refers_to", "file", "offset", "length"))
            for at in range(0, len(page), 200):
                out = []
                ranges = zip(*(w[at:at + 200] for w in where))
                for page_id, refers_to, data in zip(page[at:at + 200], refers[at:at + 200], read_ranges(folder, ranges)):
                    fields, payload = parse_record(gzip.decompress(data))
                    if fields.get("WARC-Refers-To") != (None if refers_to is None else _record_id(refers_to)):
                        raise ValueError(f"record of page {page_id} does not refer to page {refers_to}")
                    if fields["WARC-Type"] == "revisit":
                        out.append((page_id, "revisit", refers_to, None, None, None))
                        continue
                    digest = hashlib.sha1(payload)
                    if fields["WARC-Payload-Digest"] != "sha1:" + base64.b32encode(digest.digest()).decode():
                        raise ValueError(f"payload of page {page_id} does not match its digest")
                    out.append((page_id, fields["WARC-Type"], refers_to, len(payload), digest.hexdigest(), payload))
                arrays = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                names = [*kept, "payload_bytes", "payload_digest", "payload"]
                n = len(names) if with_payload else len(names) - 1
                yield pa.RecordBatch.from_arrays(arrays[:n], names=names[:n])

    ordered = (selected.select("page_id", "refers_to", "file", "offset", "length")
               .repartitionByRange(shuffle_partitions(selected), "file", "offset").sortWithinPartitions("file", "offset"))
    return ordered.mapInArrow(read, columns)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the payload columns of the response it refers to."""
    payload = [c for c in records.columns if c.startswith("payload")]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    pointed = revisits.select(F.col("refers_to").alias("page_id")).distinct()
    sources = (responses.join(pointed, "page_id", "left_semi")
               .select(F.col("page_id").alias("refers_to"), *payload).dropDuplicates(["refers_to"]))
    return responses.unionByName(revisits.drop(*payload).join(sources, "refers_to", "left"))
