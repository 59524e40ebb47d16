"""Tests for WARC reading and writing. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import zlib

import pytest

from lotlake.llm.warc import read_archives, resolve_revisits, write_archives
from lotlake.llm.warc_records import (
    Capture,
    read_records,
    build_response_record,
    build_revisit_record,
)
from tests.llm.corpora import LARGE_SCALE_SETTINGS, generate_text, table
from tests.support import assert_rows_equal, at, collect_sorted_rows, settings

CRAWL_TIME = at("2025-01-02 03:04:05")
EXACTLY_100_BYTES = "é" * 50


def make_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def make_capture(page_id, payload):
    digest = hashlib.sha256(payload).hexdigest()
    return Capture(
        page_id, "http://a.example/", "2025-01-02T03:04:05Z", digest, len(payload)
    )


def test_round_trip_deduplicates_and_restores_payloads(spark, tmp_path):
    forged_html = f"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n{'x' * 100}"
    large_html = generate_text(0, 700_000)
    responses = [
        (3, EXACTLY_100_BYTES),
        (3, EXACTLY_100_BYTES),
        (None, EXACTLY_100_BYTES),
        (5, forged_html),
        (6, large_html),
    ]
    responses += [(10, "a" * 99), (11, "a" * 99), (12, None), (13, "")]
    revisits = [
        (7, large_html, 6),
        (7, large_html, 6),
        (10, forged_html, 5),
        *((page_id, EXACTLY_100_BYTES, 3) for page_id in range(20, 90)),
    ]
    expected = [(*row, None) for row in responses] + revisits
    archive_dir = str(tmp_path / "crawl 1")
    pages = [(page_id, None, html) for page_id, html, _ in reversed(expected)]

    with settings(spark, LARGE_SCALE_SETTINGS):
        files_df = write_archives(make_pages_df(spark, pages), archive_dir, CRAWL_TIME)
        records_df = resolve_revisits(
            read_archives(spark, archive_dir, with_payloads=True)
        )
        assert_rows_equal(
            records_df.select("page_id", "payload", "refers_to", "record_type"),
            [
                (
                    page_id,
                    (html or "").encode(),
                    refers_to,
                    "revisit" if refers_to else "response",
                )
                for page_id, html, refers_to in expected
            ],
        )
    assert records_df.filter(
        "payload_bytes != length(payload) OR payload_digest != sha2(payload, 256)"
    ).isEmpty()
    assert_rows_equal(
        files_df.groupBy().sum("n_records", "n_revisits"),
        [(len(expected), len(revisits))],
    )
    revisit_targets = set(
        collect_sorted_rows(
            records_df.filter("record_type = 'revisit'"),
            "refers_to",
            "refers_to_record",
        )
    )
    assert revisit_targets <= set(
        collect_sorted_rows(
            records_df.filter("record_type = 'response'"), "page_id", "record_id"
        )
    )


def test_write_prevents_url_header_injection_and_refuses_to_overwrite(spark, tmp_path):
    malicious_df = make_pages_df(
        spark, [(1, "http://a.example/é b\r\nWARC-Type: revisit", "x")]
    )
    write_archives(malicious_df, str(tmp_path), CRAWL_TIME)
    records_df = read_archives(spark, str(tmp_path)).select("url", "record_type")
    assert_rows_equal(
        records_df, [("http://a.example/é%20b%0D%0AWARC-Type:%20revisit", "response")]
    )
    with pytest.raises(FileExistsError):
        write_archives(malicious_df, str(tmp_path), CRAWL_TIME)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert_rows_equal(
        write_archives(make_pages_df(spark, []), str(tmp_path / "empty"), CRAWL_TIME),
        [],
    )
    assert_rows_equal(
        resolve_revisits(read_archives(spark, str(tmp_path / "empty"))), []
    )


def test_revisit_with_missing_response_stays_unresolved(spark, tmp_path):
    warcinfo_record = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    revisit_record = gzip.decompress(
        build_revisit_record(make_capture(2, b"x"), make_capture(1, b"x"))
    )
    (tmp_path / "partial.warc").write_bytes(warcinfo_record + revisit_record)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes"),
        [(2, "revisit", None, None)],
    )


def test_record_is_single_gzip_member_with_required_fields():
    decompressor = zlib.decompressobj(wbits=31)
    header, block = decompressor.decompress(
        build_revisit_record(make_capture(2, b"x"), make_capture(1, b"x"))
    ).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert decompressor.eof and version == "WARC/1.1"
    assert int(fields["Content-Length"]) == len(block) - 4
    assert (
        fields["WARC-Block-Digest"]
        == f"sha256:{hashlib.sha256(block[:-4]).hexdigest()}"
    )
    assert fields["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert (
        fields["WARC-Refers-To"]
        == make_capture(1, b"x").record_id
        != fields["WARC-Record-ID"]
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"hello", b"jello", "digest"),
        (b"hello", b"hell", "length"),
        (b"WARC/1.1", b"junk", "start"),
    ],
)
def test_corrupt_record_raises_value_error(old, new, complaint):
    corrupt_record = gzip.decompress(
        build_response_record(make_capture(1, b"hello"), b"hello")
    ).replace(old, new)
    with pytest.raises(ValueError, match=complaint):
        list(read_records(io.BytesIO(corrupt_record)))
