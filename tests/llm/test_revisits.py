"""Tests for WARC parsing and revisit resolution. All crawl records are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from cardsift.llm.revisits import resolve_revisits
from cardsift.llm.urls import canonical_url
from cardsift.llm.warc import parse_records, read_warc
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
BINARY_PAYLOAD = bytes(range(256)) * 4000 + b"\r\n\r\nWARC/1.1\r\n"


def make_warc_record(record_id, record_type, url, minute, block, *fields):
    date = (
        (datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)).isoformat()
        if minute is not None
        else "soon"
    )
    lines = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(
    record_id, url, minute, *headers, body=b"body", status=200, fields=()
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""])
    return make_warc_record(
        record_id, "response", url, minute, http_head.encode("latin-1") + body, *fields
    )


def make_revisit_record(
    record_id, url, minute, *headers, profile="server-not-modified"
):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""])
    return make_warc_record(
        record_id,
        "revisit",
        url,
        minute,
        http_head.encode(),
        PROFILE_HEADER_PREFIX + profile,
    )


def make_parsed_df(spark, records):
    parsed_df = parse_records(create_literal_df(spark, zip(records), "record binary"))
    return parsed_df.withColumns(
        {name: lit(1) for name in ("row_no", "canonical_url", "response", "resolution")}
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "<HTTP://user:pw@Example.COM.:80>": "http://example.com/",
        "https://example.com:8443/a/./b/../C/%7e%2f%zz?": "https://example.com:8443/a/C/~%2F%zz",
        "https://example.com/../a/b/..#top": "https://example.com/a/",
        "http://[::1]/?z=2&utm_source=x&a=9&z=1&&gclid": "http://[::1]/?a=9&z=2&z=1",
        "example.com/a": None,
        "": None,
        None: None,
    }
    urls_df = create_literal_df(spark, zip(expected), "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_checks_validators_handles_edge_case_records_and_merges_headers(spark):
    a, b, c, d = (f"http://{host}.example/" for host in "abcd")
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 9",
        "Link: x",
        "link: y",
        "Vary: a,",
        "\tb",
        "X-Hop: old",
        "X-Odd: caf\xe9",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "LINK: z",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "TE: gzip",
    ]
    records = [
        *[make_response_record("a1", a, 0, *stored_headers, body=BINARY_PAYLOAD)] * 2,
        make_response_record("error", a, 1, status=500),
        make_response_record("cut", a, 2, fields=["WARC-Truncated: length"]),
        make_response_record("short", a, 3)[:-6],
        *[
            make_revisit_record(
                "merged", "HTTP://A.example:80/#x", 500, *revisit_headers
            )
        ]
        * 2,
        make_revisit_record("too early", a, 0),
        make_revisit_record("other tag", a, 9, 'ETag: "2"'),
        make_revisit_record("only a date", a, 9, "Last-Modified: Monday"),
        make_revisit_record("by digest", a, 9, profile="identical-payload-digest"),
        make_response_record("b1", b, 0, 'ETag: "1"'),
        make_response_record("b2", b, 5, 'ETag: "2"'),
        make_revisit_record("stale tag", b, 9, 'ETag: "1"'),
        *(
            make_response_record(record_id, c, 0, "Last-Modified: Monday", body=b"")
            for record_id in ("c1", "c2")
        ),
        make_revisit_record("same date", c, 9, "Last-Modified: Monday", 'ETag: "new"'),
        make_revisit_record("other date", c, 9, "Last-Modified: Friday"),
        make_warc_record(
            "no headers",
            "revisit",
            c,
            9,
            b"",
            PROFILE_HEADER_PREFIX + "server-not-modified",
        ),
        make_revisit_record("never fetched", d, 9),
        make_revisit_record("no url", "", 9),
        make_revisit_record("no time", a, None),
        *(
            None,
            b"",
            b"\xff junk",
            make_warc_record("info", "warcinfo", a, 1, b"software: none"),
        ),
    ]
    result = resolve_revisits(make_parsed_df(spark, records)).collect()
    assert_same_rows(
        [
            (row.record_id, row.resolution, row.response_id, row.payload)
            for row in result
        ],
        [
            *[("merged", "resolved", "a1", BINARY_PAYLOAD)] * 2,
            *(
                (record_id, "resolved", "c2", b"")
                for record_id in ("same date", "no headers")
            ),
            *(
                (record_id, "validator_mismatch", "a1", None)
                for record_id in ("other tag", "only a date")
            ),
            ("stale tag", "validator_mismatch", "b2", None),
            ("other date", "validator_mismatch", "c2", None),
            *(
                (record_id, "no_earlier_response", None, None)
                for record_id in ("too early", "never fetched")
            ),
            *(
                (record_id, "unusable", None, None)
                for record_id in ("no url", "no time")
            ),
            ("by digest", "other_profile", None, None),
        ],
    )
    retained_headers = [
        ("Content-Length", "9"),
        ("Vary", "a, b"),
        ("X-Hop", "old"),
        ("X-Odd", "caf�"),
    ]
    assert next(row.headers for row in result if row.payload) == [
        *retained_headers,
        ("etag", 'W/"1"'),
        ("LINK", "z"),
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 4 + ["http://a.example/", "http://b.example/"]
    fetches = {(rng.choice(urls), rng.randrange(-2000, 2000, 10)) for _ in range(40)}
    revisits = [(rng.choice(urls), rng.randrange(-2100, 2100, 5)) for _ in range(600)]
    records = [
        make_response_record("same id", url, minute, body=f"{url}{minute}".encode())
        for url, minute in fetches
    ]
    records += [make_revisit_record(i, *revisit) for i, revisit in enumerate(revisits)]

    def get_expected_payload(url, minute):
        earlier_minutes = [
            fetch_minute
            for fetch_url, fetch_minute in fetches
            if fetch_url == url and fetch_minute < minute
        ]
        return f"{url}{max(earlier_minutes)}".encode() if earlier_minutes else None

    result = resolve_revisits(make_parsed_df(spark, records)).select(
        "record_id", "payload"
    )
    assert_same_rows(
        result,
        [
            (str(i), get_expected_payload(*revisit))
            for i, revisit in enumerate(revisits)
        ],
    )


def test_handles_null_headers_null_payloads_and_empty_archive(spark):
    records_df = make_parsed_df(
        spark,
        [
            make_response_record("a", "http://a.example", 0),
            make_revisit_record("b", "http://a.example", 1),
        ],
    )
    null_cols = {
        name: when(lit(False), col(name))
        for name in ("record_id", "headers", "payload", "truncated")
    }
    (row,) = resolve_revisits(records_df.withColumns(null_cols)).collect()
    assert (row.resolution, row.headers, row.payload) == ("resolved", [], b"")
    assert resolve_revisits(make_parsed_df(spark, [])).isEmpty()


def test_reads_plain_and_gzipped_archives_and_raises_on_truncation(spark, folder):
    records = [
        make_response_record("a", "http://a.example", 0, body=BINARY_PAYLOAD),
        make_revisit_record("b", "http://a.example", 1),
    ]
    Path(folder, "plain one.warc").write_bytes(b"".join(records))
    Path(folder, "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    expected = [("a", 200, BINARY_PAYLOAD), ("b", 304, b"")] * 2
    assert_same_rows(
        read_warc(spark, folder).select("record_id", "status", "payload"), expected
    )
    Path(folder, "cut.warc").write_bytes(records[0][:500])
    with pytest.raises(Exception, match="cut.warc has a damaged record"):
        read_warc(spark, folder).collect()
