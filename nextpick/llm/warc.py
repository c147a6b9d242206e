"""Writing and reading indexed WARC 1.1 archives.

Every record is a separate gzip member, and the writer stores its offset, length, URL and digest in a
Parquet index. To read, filter the index like any table and pass the result to ``read_records``, which
fetches only those byte ranges, coalescing nearby ranges into one request.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    length,
    lit,
    lpad,
    regexp_extract_all,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextpick.llm.texts import ROW_BYTES, encode_utf8
from nextpick.operators.joins import salted_lookup_join
from nextpick.settings import get_parallelism
from nextpick.sources.files import open_in_task, qualify_path
from nextpick.sources.workspace import materialize

_RECORD_FIELDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string"
INDEX_SCHEMA = f"{_RECORD_FIELDS}, archive string, offset bigint, length bigint"
RECORD_SCHEMA = f"{_RECORD_FIELDS}, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_END = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
# Bounds memory use, since a task buffers the index entries of its open archive.
_MAX_ARCHIVE_RECORDS = 100_000


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in WARC's upper-case base32 format. Ten hex digits map to eight base32 digits."""
    groups = regexp_extract_all(F.sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row into a new folder and return the stored index.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest page_id is stored as a response and the others
    as revisits of it. Null ids sort lowest, and rows that tie for the largest id are all responses.
    Other columns are ignored, and empty input produces an empty index.

    An archive is closed once it reaches ``archive_bytes``, and gets its final name only when complete.
    The index is committed last and lists only the archives of successful tasks.
    """
    spark = pages.sparkSession
    records = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), encode_utf8(col("html"))
    )
    records = records.toDF("page_id", "url", "payload").withColumn(
        "sha1", F.sha1("payload")
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    warc_records = salted_lookup_join(
        records, materialize(originals, "originals"), "sha1", "left"
    ).select(
        "page_id",
        "url",
        "sha1",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original")).alias("refers_to"),
        length("payload").alias("payload_bytes"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    location = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first in rows:
            yield from _rows_to_batches(
                _write_archive(chain([first], rows), location, date, archive_bytes),
                schema,
            )

    warc_records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder``, with one row per record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame,
    folder: str,
    max_gap: int = 64 << 10,
    max_request: int = 8 << 20,
) -> DataFrame:
    """Read the stored record for each row of ``index_df``. Revisit records have a null payload.

    Records at most ``max_gap`` bytes apart are fetched in one request, limited to ``max_request`` bytes
    unless a single record is larger. A corrupt record or a digest mismatch with the index fails the job.
    """
    spark = index_df.sparkSession
    location = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch(entries: Iterator[dict]) -> Iterator[dict]:
        file_system, root = open_in_task(f"{location}/archives")
        for archive, archive_entries in groupby(
            entries, key=lambda entry: entry["archive"]
        ):
            with file_system.open_input_file(f"{root}/{archive}") as file:
                for request in coalesce_ranges(archive_entries, max_gap, max_request):
                    start = request[0]["offset"]
                    data = file.read_at(_end_offset(request[-1]) - start, start)
                    for entry in request:
                        yield _parse_record(
                            data[entry["offset"] - start : _end_offset(entry) - start],
                            entry,
                        )

    entries_df = index_df.select("archive", "offset", "length", "url", "payload_digest")
    sort_keys = ["archive", "offset"]
    sorted_df = entries_df.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(sort_keys)
    return sorted_df.mapInArrow(
        lambda batches: _rows_to_batches(fetch(_iter_rows(batches)), schema),
        RECORD_SCHEMA,
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read (page_id, url, html) for each row of ``index_df``. A revisit gets its response's html, selected or not."""
    responses = read_index(index_df.sparkSession, folder).where(
        "record_type = 'response'"
    )
    matched_responses = responses.join(
        index_df.select("payload_digest").distinct(), "payload_digest"
    )
    records = read_records(matched_responses.dropDuplicates(["payload_digest"]), folder)
    bodies = materialize(
        records.select("payload_digest", col("payload").cast("string").alias("html")),
        "bodies",
    )
    pages = salted_lookup_join(
        index_df.select("page_id", "url", "payload_digest"), bodies, "payload_digest"
    )
    return pages.drop("payload_digest")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_request: int
) -> Iterator[list[dict]]:
    """Split one archive's index entries, sorted by offset, into groups that each take a single range request."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_request
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _write_archive(
    rows: Iterator[dict], location: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write rows to one archive until it is full, and return their index entries."""
    file_system, root = open_in_task(f"{location}/archives")
    file_system.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha1()
    entries = []
    size = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for row in rows:
            row["payload_digest"] = base64.b32encode(
                bytes.fromhex(row["sha1"])
            ).decode()
            member = gzip.compress(
                _format_record(row, row.pop("payload"), date), compresslevel=4, mtime=0
            )
            file.write(member)
            content_hash.update(member)
            entries.append(row | {"offset": size, "length": len(member)})
            size += len(member)
            if size >= archive_bytes or len(entries) == _MAX_ARCHIVE_RECORDS:
                break
    # The name is content-addressed, so a retried task can only overwrite an archive with identical bytes.
    name = f"{content_hash.hexdigest()}.warc.gz"
    file_system.move(temp_path, f"{root}/{name}")
    return (entry | {"archive": name} for entry in entries)


def _format_record(row: dict, payload: bytes, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
    block = http_header.encode() + _HEADER_END + payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": _record_id(row["page_id"], row["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(row["refers_to"], row["sha1"])
        fields["Refers-To-Page-ID"] = row["refers_to"]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _HEADER_END + block + _HEADER_END


def _parse_record(member: bytes, entry: dict) -> dict:
    header, _, body = gzip.decompress(member).partition(_HEADER_END)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_HEADER_END)[2]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['archive']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1}').urn}>"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get("payload") or b"") + ROW_BYTES
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
