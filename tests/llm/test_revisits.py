"""Tests for WARC parsing and revisit resolution. Records are synthetic, some deliberately malformed."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regulars.llm.revisits import canonical_url, resolve_revisits
from regulars.llm.warc import format_record, header, parse_records, read_warc
from tests.llm.corpus import with_conflicting_columns

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_id, record_type, url, second, http_block: bytes, fields=()
) -> bytes:
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-01-01T00:00:{second:02}Z",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + http_block + b"\r\n\r\n"


def make_response_record(
    record_id, url, second, *headers, body=b"page", status=200, fields=()
) -> bytes:
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + body
    )
    return make_warc_record(record_id, "response", url, second, http_block, fields)


def make_revisit_record(record_id, url, second, *headers, fields=()) -> bytes:
    http_block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        record_id, "revisit", url, second, http_block, (REVISIT_PROFILE_HEADER, *fields)
    )


def parse_and_resolve_revisits(spark, records: list) -> list:
    raw_df = spark.createDataFrame(
        [(record,) for record in records], "record binary"
    ).coalesce(2)
    return resolve_revisits(parse_records(with_conflicting_columns(raw_df))).collect()


def test_all_revisit_resolution_outcomes(spark):
    etag = 'ETag: "1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    digest = "WARC-Payload-Digest: sha1:AA"
    other_digest = "WARC-Payload-Digest: sha1:BB"
    records = [
        make_response_record("a1", "http://a/", 1, etag, last_modified),
        make_response_record("a2", "http://a/", 5, other_etag, last_modified),
        make_response_record("error", "http://a/", 7, etag, status=500),
        make_response_record(
            "marked", "http://a/", 7, etag, fields=["WARC-Truncated: length"]
        ),
        make_response_record("short", "http://a/", 7, etag, body=b"x" * 50)[:-30],
        make_response_record("b1", "http://b/", 1, fields=[digest]),
        make_response_record("b1", "http://b/", 1, fields=[digest]),
        make_revisit_record("same time", "http://a/", 1, etag),
        make_revisit_record("weak", "<HTTP://A:80#top>", 5, 'etag: W/"1"'),
        make_revisit_record("stale", "http://a/", 6, etag, last_modified),
        make_revisit_record("dated", "http://a/", 8, last_modified),
        make_revisit_record("bare", "http://a/", 8),
        make_revisit_record("bare", "http://a/", 8),
        make_warc_record(
            "no block", "revisit", "http://b/", 2, b"", [REVISIT_PROFILE_HEADER, digest]
        ),
        make_revisit_record("other bytes", "http://b/", 2, fields=[other_digest]),
        make_revisit_record("no time", "http://a/", 99, etag),
        make_revisit_record("no url", "", 9, etag),
        make_warc_record(
            "other profile",
            "revisit",
            "http://a/",
            9,
            b"",
            ["WARC-Profile: same-digest"],
        ),
        make_warc_record(
            "request", "request", "http://a/", 9, b"GET / HTTP/1.1\r\n\r\n"
        ),
        *(
            None,
            b"",
            b"\xff\x00junk",
            b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n",
        ),
    ]
    assert sorted(
        (r.record_id, r.outcome, r.response_id, r.payload)
        for r in parse_and_resolve_revisits(spark, records)
    ) == [
        ("bare", "no_validator", "a2", None),
        ("bare", "no_validator", "a2", None),
        ("dated", "resolved", "a2", b"page"),
        ("no block", "resolved", "b1", b"page"),
        ("no time", "malformed", None, None),
        ("no url", "malformed", None, None),
        ("other bytes", "validator_mismatch", "b1", None),
        ("same time", "no_earlier_response", None, None),
        ("stale", "validator_mismatch", "a2", None),
        ("weak", "resolved", "a1", b"page"),
    ]


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nWARC/1.1\r\n\r\n"
    response_headers = [
        "Content-Type: a/b;",
        "\tq=1",
        "Vary: x",
        "Vary: y",
        'ETag: "1"',
        "Link: 1",
        "Link: 2",
    ]
    revisit_headers = [
        "Content-Type: c/d",
        "Content-Length: 0",
        "Set-Cookie: s",
        "VARY: z",
        'ETag: "1"',
    ]
    (row,) = parse_and_resolve_revisits(
        spark,
        [
            make_response_record("r", "http://é/", 1, *response_headers, body=body),
            make_revisit_record("v", "http://É/", 2, *revisit_headers),
        ],
    )
    assert row.payload == body
    assert row.headers == [
        ("content-type", "a/b; q=1"),
        ("link", "1"),
        ("link", "2"),
        ("vary", "z"),
        ("etag", '"1"'),
    ]


def test_hot_url_with_timestamp_ties_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)

    def generate_captures(prefix: str, count: int) -> list[tuple]:
        urls = [f"http://{rng.choice(['hot', 'hot', i % 20])}/" for i in range(count)]
        return [
            (f"{prefix}{i}", url, rng.randrange(60), f"ETag: {i % 2}")
            for i, url in enumerate(urls)
        ]

    responses = generate_captures("r", 40)
    revisits = generate_captures("v", 300)
    expected = Counter()
    for revisit_id, revisit_url, revisit_second, revisit_etag in revisits:
        earlier_responses = [
            (second, response_id, etag)
            for response_id, url, second, etag in responses
            if url == revisit_url and second < revisit_second
        ]
        _, latest_id, etag = max(earlier_responses, default=(None, None, None))
        expected[
            revisit_id, latest_id, latest_id.encode() if etag == revisit_etag else None
        ] += 1
    records = [
        make_response_record(*capture, body=capture[0].encode())
        for capture in responses
    ]
    records += [make_revisit_record(*capture) for capture in revisits]
    assert (
        Counter(
            (r.record_id, r.response_id, r.payload)
            for r in parse_and_resolve_revisits(spark, records)
        )
        == expected
    )


def test_empty_input(spark):
    assert parse_and_resolve_revisits(spark, []) == []


def test_canonical_urls(spark):
    expected = {
        " HTTPS://User@Example.COM:443?b=2&utm_source=x&a=1#top": "https://example.com/?a=1&b=2",
        "http://example.com:443/Path/?": "http://example.com:443/Path/",
        "http://[::1]:80/a:80?gclid=1": "http://[::1]/a:80",
        "dns:Example.com": "dns:Example.com",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


@pytest.mark.parametrize(
    "name, pack", [("crawl.warc", bytes), ("crawl.warc.gz", gzip.compress)]
)
def test_files_are_split_into_records_by_content_length(spark, tmp_path, name, pack):
    archive = make_response_record("inner", "http://i/", 1) * 2
    bodies = {
        "first": b"\xff\xfe\x00",
        "nested": archive,
        "after": b"",
        "last": archive,
    }
    records = [
        make_response_record(record_id, "http://a/", 1, body=body)
        for record_id, body in bodies.items()
    ]
    records.insert(
        2,
        make_response_record("cut", "http://a/", 1, body=b"x" * 90)[:-60] + b"\r\n\r\n",
    )
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    rows = parse_records(read_warc(spark, str(tmp_path))).collect()
    assert {row.record_id: row.payload for row in rows if row.complete} == bodies
    assert [row.record_id for row in rows if not row.complete] == ["cut"]


def test_format_and_parse_round_trip(spark):
    fields = F.array(
        header("WARC-Type", F.lit("response")), header("WARC-Truncated", F.lit(None))
    )
    record_col = format_record(
        fields, F.lit(200), F.array(header("A", F.lit("é: b"))), F.lit(b"\xff")
    )
    row = parse_records(spark.range(1).select(record_col.alias("record"))).first()
    assert (row.record_type, row.status, row.payload) == ("response", 200, b"\xff")
    assert row.complete and row.headers == [("a", "é: b")]
