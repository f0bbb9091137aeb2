"""Tests that WARC archives round-trip losslessly. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bunchwatch.llm import jobs, warc, warc_records
from tests.builders import make_df
from tests.compare import assert_matches_sql, to_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def build_segmented_records(page_id, payload, refers_to=None):
    page = {"page_id": page_id, "url": "http://pages.invalid/", "refers_to": refers_to}
    page |= {"payload": payload, "sha1": hashlib.sha1(payload).hexdigest()}
    return list(warc_records.build_page_records(page, "2024-04-10T12:00:00Z", 150, 30))


def test_payloads_round_trip_when_segments_span_files(spark, tmp_path):
    edge_case_html = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00 梦🙂"
    htmls = [
        None,
        "",
        edge_case_html,
        edge_case_html * 40,
        *("é" * size for size in range(45, 65)),
        "z" * 50_000,
    ]
    rows = [
        (n, "http://a.invalid/x y\r\nForged: 1" if n else None, h)
        for n, h in enumerate(htmls)
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"sha1": F.lit(1), "payload": F.lit(2)}
    )
    warc.write_warc(
        pages, str(tmp_path / "out"), 200, chunk_bytes=64, archive_bytes=5000
    )

    records = warc.read_warc(spark, str(tmp_path / "out"))
    escaped_url = "http://a.invalid/x%20y%0D%0AForged:%201"
    assert to_sorted_rows(records.select("page_id", "payload", "fault", "url")) == [
        (n, (h or "").encode(), None, escaped_url if n else "about:blank")
        for n, h in enumerate(htmls)
    ]
    files = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert len(files) > 10
    assert all(
        file.startswith(b"WARC/1.1\r\n") and file.endswith(b"\r\n\r\n")
        for file in files
    )
    assert sum(file.count(b"WARC-Type: continuation") for file in files) > 250


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, large),
        (7, large),
        (3, large),
        (3, large),
        (None, large),
        (4, small),
        (5, small),
    ]
    pages = make_df(
        spark, [(page_id, None, html) for page_id, html in rows], PAGES_SCHEMA
    )
    warc.write_warc(pages, str(tmp_path / "out"), segment_bytes=600)
    result_df = warc.list_pages(warc.read_warc(spark, str(tmp_path / "out")))
    assert to_sorted_rows(result_df.drop("payload_digest", "fault")) == [
        (1, 1000, "revisit", 7),
        (3, 1000, "revisit", 7),
        (4, 999, "response", None),
        (5, 999, "response", None),
        (7, 1000, "response", None),
        (None, 1000, "response", None),
    ]


def test_corrupt_records_report_fault_type_without_affecting_valid_records(
    spark, tmp_path
):
    payload = b"0123456789" * 50
    valid, missing_middle, missing_last, bad_length, bad_digest, bad_framing = (
        build_segmented_records(n, payload) for n in range(6)
    )
    records = [
        *valid,
        valid[1],
        *missing_middle[:1],
        *missing_middle[2:],
        *missing_last[:-1],
    ]
    records += [
        record.replace(b"Total-Length: ", b"Total-Length: 1") for record in bad_length
    ]
    records += [record.replace(b"56789012", b"xxxxxxxx") for record in bad_digest]
    records += [record.replace(b"\r\n1e\r\n", b"\r\n1f\r\n") for record in bad_framing]
    records += build_segmented_records(6, payload, refers_to=99)
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "cut.warc").write_bytes(
        b"".join(
            build_segmented_records(7, b"ok") + build_segmented_records(8, b"lost")
        )[:-9]
    )

    result_df = warc.list_pages(warc.read_warc(spark, str(tmp_path)))
    assert to_sorted_rows(result_df.select("page_id", "payload_bytes", "fault")) == [
        (0, 500, None),
        (1, None, "segments"),
        (2, None, "segments"),
        (3, None, "total_length"),
        (4, None, "digest"),
        (5, None, "framing"),
        (6, None, "reference"),
        (7, 2, None),
        (None, None, "archive"),
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"1;x=1\r\na\r\nA\r\n01234\r\n789\r\n0\r\nTail: x\r\n\r\n",
            b"a01234\r\n789",
        ),
        (CHUNKED_RESPONSE_HEADER + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"zz\r\n", None),
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (b"HTTP/1.1 200", None),
    ],
)
def test_extract_http_payload_handles_transfer_encoding(message, payload):
    assert warc_records.extract_http_payload(message) == payload


def test_empty_input(spark, tmp_path):
    warc.write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert warc.list_pages(warc.read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.warc_round_trip(spark, sample_dir)
    assert_matches_sql(result_df, jobs.WARC_ROUND_TRIP_SQL, sample_dir)
