"""Tests for WARC reading and writing. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from platewise.llm import queries, warc, warc_format
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, table

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_record_metadata(pages: list[tuple]) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda p: p[0] or -1)
    }
    return Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if canonical_ids[payload] == page_id
                else ("revisit", canonical_ids[payload])
            ),
            None,
        )
        for page_id, payload in payloads
    )


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {
        "WARC-Type": "continuation" if segment_number > 1 else "response",
        "WARC-Record-ID": (
            f"{origin_id}{segment_number}" if segment_number > 1 else origin_id
        ),
        "WARC-Segment-Origin-ID": origin_id if segment_number > 1 else None,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_format.format_record(fields, block)


def test_query_on_sample_and_edge_case_pages(spark, sample_dir, tmp_path, as_if_large):
    pages = list(map(tuple, queries.read_table(spark, sample_dir, "pages").collect()))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["<p>hot</p>"] * 200,
        *["é" * 1_000_000] * 2,
    ]
    pages += [(1000 + n, None, text) for n, text in enumerate(texts)]
    pages += [
        *[(5000, "u", "twice" * 9000)] * 2,
        (None, "u", "no id"),
        (None, "u", "<p>hot</p>"),
    ]
    pages_df = corpus.with_clashing_columns(table(spark, pages, PAGES_SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == expected_record_metadata(pages)


def test_round_trip_with_segments_spread_over_files(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: no", warc_like_text * 9),
        (2, None, "😀" * 99),
    ]
    layout = warc.ArchiveLayout(chunk_bytes=7, segment_bytes=50, file_bytes=150)
    warc.write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"), layout
    )

    archives = list((tmp_path / "out").glob("part-*"))
    assert len(archives) > 6
    for archive in archives:
        assert gzip.decompress(archive.read_bytes()).endswith(b"\r\n\r\n")
        first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC-Date") == 1
        )
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert set(collect_multiset(records, "page_id", "url", "payload", "problem")) == {
        (1, "http://a.example/x%20y%0D%0AWARC-Type:%20no", pages[0][2].encode(), None),
        (2, "about:blank", pages[1][2].encode(), None),
    }


def test_revisit_records_require_minimum_payload_size(spark, tmp_path):
    pages_df = table(
        spark,
        [(n, "u", html) for n, html in enumerate(["a", "a", "é", "é"])],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        pages_df, str(tmp_path / "out"), warc.ArchiveLayout(min_revisit_bytes=2)
    )
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert collect_multiset(records.filter("record_type = 'revisit'"), "page_id") == {
        (2,): 1
    }


def test_corruption_is_reported_per_record(spark, tmp_path):
    last_block = b"c\r\n2;note=1\r\nde\r\n0\r\nTrailer: x\r\n\r\n"
    first_block = CHUNKED_HTTP_HEADER + b"3\r\na"
    total_length = len(CHUNKED_HTTP_HEADER) + 5 + len(last_block)

    def make_response_record(record_id: str, block: bytes, **fields) -> bytes:
        return warc_format.format_record(
            {"warc-type": "response", "WARC-Record-ID": record_id, **fields}, block
        )

    gzip_records = [
        make_segment_record(name, 3, last_block, total_length)
        for name in ("sound", "gap", "headless", "clash")
    ]
    gzip_records += [
        make_segment_record("length", 3, last_block, total_length + 1),
        make_segment_record("clash", 2, b"B"),
    ]
    plain_records = [
        make_segment_record(name, 1, first_block)
        for name in ("sound", "gap", "length", "endless", "clash")
    ]
    plain_records += [
        make_segment_record(name, 2, b"b")
        for name in ("sound", "sound", "length", "headless", "clash")
    ]
    plain_records += [
        make_response_record("plain", b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc"),
        make_response_record("chunks", CHUNKED_HTTP_HEADER + b"5\r\nabc\r\n0\r\n\r\n"),
        make_response_record(
            "digest",
            CHUNKED_HTTP_HEADER + b"0\r\n\r\n",
            **{"WARC-Payload-Digest": "sha1:" + "A" * 32},
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + b"\x1f\x8b\x08"
    )
    (tmp_path / "b.warc").write_bytes(
        b"".join(plain_records) + make_response_record("cut", b"x" * 50)[:-20]
    )

    records = warc.read_archives(spark, str(tmp_path))
    assert collect_multiset(records, "record_id", "payload", "problem") == Counter(
        [
            ("sound", b"abcde", None),
            ("plain", b"3\r\nabc", None),
            *(
                (name, None, "missing_segment")
                for name in ("gap", "headless", "endless", "clash")
            ),
            ("length", None, "wrong_total_length"),
            ("chunks", None, "bad_chunks"),
            ("digest", b"", "wrong_digest"),
            (None, None, "cut_short"),
            (None, None, "bad_gzip"),
        ]
    )


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(table(spark, [(1, "u", "x")], PAGES_SCHEMA), str(tmp_path))


def test_empty_table(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
