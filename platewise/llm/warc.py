"""Write pages as WARC archives, and read archives back with their segments reassembled.

A record that is larger than a segment is written as a first segment and continuation records,
which may end up in different files. The reader groups segments by origin id, sorts them by segment
number, checks that none is missing and that their lengths add up to the declared total, and then
strips the HTTP header and chunk framing. Unsegmented records are decoded in the task that reads
them and are never shuffled.

All file I/O goes through Spark's own readers and writers, so any storage backend works and a
failed task leaves no partial output.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import warc_format
from platewise.llm.documents import document_key, join_annotations
from platewise.llm.grouping import filter_duplicate_keys
from platewise.llm.tasks import map_batches
from platewise.llm.warc_format import MalformedRecord, parse_int64
from platewise.operators.joins import prepare_for_skew_join
from platewise.sources.scratch import stage, staged, temporary_stages

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

_HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_id string, "
    "declared_digest string, file string"
)
_HEADER_COLUMNS = [column.split()[0] for column in _HEADER_SCHEMA.split(",")]
_RECORD_SCHEMA = (
    f"{_HEADER_SCHEMA}, payload binary, payload_digest string, problem string"
)
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, origin_id string, number long, total_length long, block binary"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits in bytes for an HTTP chunk, a record's block, and all blocks in one file.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated into revisit records.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 0
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self):
        if not (
            0 < self.chunk_bytes
            and 0 < self.segment_bytes <= min(self.file_bytes, 8 << 20)
        ):
            raise ValueError(
                "sizes must be above 0, and a segment at most 8 MiB and a file"
            )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(doc_key: dict, segment: int = 1) -> str:
    name = f"{doc_key['doc_id']}/{doc_key['text_hash']}/{segment}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _batch_rows(rows: Iterable[dict], binary_column: str) -> Iterator[dict]:
    """Group rows into columnar batches of a few megabytes each."""
    batch, batch_bytes = [], 0
    for row in rows:
        if batch_bytes >= _BATCH_BYTES:
            yield {name: [buffered_row[name] for buffered_row in batch] for name in row}
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += len(row[binary_column] or b"") + _ROW_BYTES
    if batch:
        yield {
            name: [buffered_row[name] for buffered_row in batch] for name in batch[0]
        }


def _build_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_uri(page["url"]),
    }
    first_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["doc"]),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["doc"]["doc_id"],
    }
    if page["original"]:
        first_fields["WARC-Type"], first_fields["WARC-Profile"] = (
            "revisit",
            _REVISIT_PROFILE,
        )
        first_fields["WARC-Refers-To"] = _record_id(page["original"])
        yield warc_format.format_record(first_fields, warc_format.HTTP_RESPONSE_HEADER)
        return

    block = warc_format.build_chunked_response(page["payload"], layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    first_fields["WARC-Segment-Number"] = 1 if len(starts) > 1 else None
    yield warc_format.format_record(first_fields, block[: layout.segment_bytes])
    for segment_number, start in enumerate(starts[1:], 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["doc"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        yield warc_format.format_record(
            continuation, block[start : start + layout.segment_bytes]
        )


def _gzip_members(layout: ArchiveLayout, pages: pa.RecordBatch) -> Iterator[dict]:
    """Compress each record into a gzip member and drop its last byte.

    That byte is the most significant byte of the record's size, so it is always 0. Spark's text
    writer restores it as the line separator.
    """
    date = layout.captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = (
        {"member": zlib.compress(record, level=1, wbits=31)[:-1]}
        for start in range(0, len(pages), 256)
        for page in pages.slice(start, 256).to_pylist()
        for record in _build_page_records(page, layout, date)
    )
    return _batch_rows(members, "member")


@staged
def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate ``doc`` to its ``original``, the highest-id page with the same payload."""
    digests = stage(
        pages.select("doc", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    canonical_doc = F.max(F.struct("doc.doc_id", "doc"))["doc"]
    duplicates = filter_duplicate_keys(digests, ["digest"], original=canonical_doc)
    return (
        duplicates.filter(F.col("doc") != F.col("original"))
        .select("doc", "original")
        .distinct()
    )


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout | None = None
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with identical
    payloads, the one with the highest id (nulls sort lowest) is stored as a response and the rest
    as revisit records. Rows with the same id and HTML produce duplicates of one record. A null URL
    is written as ``about:blank``.

    Each file is a standard archive with one gzip member per record. Spark assigns the file names.
    """
    layout = layout or ArchiveLayout()
    pages = pages.select(
        document_key("page_id", "html"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    with temporary_stages():
        revisits = _find_revisits(
            pages.filter(F.length("payload") >= layout.min_revisit_bytes)
        )
        annotated, annotation = join_annotations(pages, revisits, key=F.col("doc"))
        with_original = annotated.withColumn("original", annotation["original"]).drop(
            annotation
        )
        members = map_batches(
            with_original, partial(_gzip_members, layout), "member binary"
        )
        writer = members.select(F.col("member").cast("string")).write
        writer = writer.option(
            "maxRecordsPerFile", layout.file_bytes // layout.segment_bytes
        )
        writer.text(folder, compression="none", lineSep="\0")


def _iter_raw_records(
    archives: pa.RecordBatch,
) -> Iterator[tuple[dict, dict, bytes | str]]:
    """Yield each record's parsed header, raw fields and block.

    For a corrupt file, the last item holds an error code in place of the block.
    """
    for path, content in zip(archives["path"].to_pylist(), archives["content"]):
        stream = io.BytesIO(content.as_py())
        if stream.getvalue().startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for fields, block in warc_format.parse_records(stream):
                yield _parse_header(fields, path), fields, block
        except MalformedRecord as error:
            yield _parse_header({}, path), {}, str(error)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield _parse_header({}, path), {}, "bad_gzip"


def _parse_header(fields: dict, path: str) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_id": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "file": path,
    }


def _build_row_without_payload(header: dict, error_code: str | None) -> dict:
    return {**header, "payload": None, "payload_digest": None, "problem": error_code}


def _decode_record(header: dict, block: bytes) -> dict:
    """Decode a complete record into an output row."""
    if header["record_type"] == "revisit":
        return _build_row_without_payload(header, None)
    try:
        is_http = header["record_type"] == "response" and block.startswith(b"HTTP/")
        payload = warc_format.extract_response_payload(block) if is_http else block
    except MalformedRecord as error:
        return _build_row_without_payload(header, str(error))
    digest = _digest(payload)
    algorithm, _, declared = (header["declared_digest"] or "").upper().partition(":")
    is_mismatch = (
        is_http
        and algorithm == "SHA1"
        and len(declared) == len(digest)
        and declared != digest
    )
    error_code = "wrong_digest" if is_mismatch else None
    return {
        **header,
        "payload": payload,
        "payload_digest": digest,
        "problem": error_code,
    }


def _read_unsegmented_records(archives: pa.RecordBatch) -> Iterator[dict]:
    rows = (
        (
            _decode_record(header, block)
            if isinstance(block, bytes)
            else _build_row_without_payload(header, block)
        )
        for header, fields, block in _iter_raw_records(archives)
        if "warc-segment-number" not in fields
    )
    return _batch_rows(rows, "payload")


def _read_segments(archives: pa.RecordBatch) -> Iterator[dict]:
    rows = (
        {
            **header,
            "origin_id": fields.get("warc-segment-origin-id", header["record_id"]),
            "number": parse_int64(fields["warc-segment-number"]),
            "total_length": parse_int64(fields.get("warc-segment-total-length")),
            "block": block,
        }
        for header, fields, block in _iter_raw_records(archives)
        if "warc-segment-number" in fields
    )
    return _batch_rows(rows, "block")


def _decode_reassembled(records: pa.RecordBatch) -> Iterator[dict]:
    headers = records["head"].to_pylist()
    error_codes = records["problem"].to_pylist()
    rows = (
        (
            _build_row_without_payload(header, error_code)
            if error_code
            else _decode_record(header, b"".join(blocks.as_py()))
        )
        for header, error_code, blocks in zip(headers, error_codes, records["blocks"])
    )
    return _batch_rows(rows, "payload")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    records = segments.groupBy("origin_id").agg(
        F.min(F.struct("number", F.struct(*_HEADER_COLUMNS).alias("head")))[
            "head"
        ].alias("head"),
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"),
    )
    expected_numbers = F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long"))
    length = F.aggregate(
        "parts.block", F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    is_complete = (
        F.col("parts.number").eqNullSafe(expected_numbers)
        & F.col("total_length").isNotNull()
    )
    error_code = F.when(~is_complete, "missing_segment").when(
        length != F.col("total_length"), "wrong_total_length"
    )
    validated = records.select(
        F.col("head").withField("record_id", F.col("origin_id")).alias("head"),
        error_code.alias("problem"),
        F.col("parts.block").alias("blocks"),
        F.explode(F.sequence(F.lit(1), "copies")),
    )
    return map_batches(
        validated.select("head", "problem", "blocks"),
        _decode_reassembled,
        _RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped archives into one row per record, reassembling segments.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``,
    ``declared_digest`` and ``file`` from the header; ``payload``, null for a revisit;
    ``payload_digest``, its Base32-encoded SHA-1; and ``problem``, null for a valid record.

    Corrupt data does not raise. It produces a row with an error code in ``problem``:
    ``missing_segment`` (also used for conflicting segments with the same number),
    ``wrong_total_length``, ``not_http``, ``bad_chunks`` or ``wrong_digest``. After
    ``not_a_record``, ``bad_length``, ``cut_short`` or ``bad_gzip``, the rest of that file cannot
    be read. Each task holds an entire file in memory in its stored form.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    unsegmented = map_batches(archives, _read_unsegmented_records, _RECORD_SCHEMA)
    return unsegmented.union(
        _reassemble_segments(map_batches(archives, _read_segments, _SEGMENT_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill the given columns of each revisit record from the response it refers to.

    The response's page id is added as ``refers_to``. It and the filled columns are null if the
    response is not in ``records``. The input is scanned twice, so pass a materialized DataFrame.
    """
    responses = (
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max(F.struct("page_id", *columns)).alias("_response"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    response_columns = {name: F.col("_response")[name] for name in columns}
    revisits = (
        records.filter(is_revisit)
        .join(prepare_for_skew_join(responses), "refers_to_id", "left")
        .withColumns({**response_columns, "refers_to": F.col("_response.page_id")})
        .drop("_response")
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
