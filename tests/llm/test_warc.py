"""Tests for WARC archives and the merged capture index, using synthetic pages and corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shopsift.llm import frames, queries, warc
from shopsift.llm.capture_index import build_capture_index, merge_runs, url_key
from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    evaluate,
    run_sql,
    collect_tuples,
)
from tests.llm.corpus import generate_prose, with_clashing_columns

LARGE_TEXT = "é" * 500


def make_pages_df(spark, rows, schema="page_id bigint, url string, html string"):
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def round_trip_warc(spark, archive_dir, pages_df, **options):
    warc.write_archives(pages_df, str(archive_dir), **options)
    return warc.read_archives(warc.list_archives(spark, str(archive_dir)))


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Shop.example:443/A/b/?y=2&x=1#top": "example,shop)/a/b?x=1&y=2",
        "http://m.shop.example:8080": "example,shop,m:8080)/",
        "/relative": ")/relative",
        None: None,
    }
    assert evaluate(spark, url_key, list(expected_keys)) == list(expected_keys.values())


@pytest.mark.parametrize("hot_groups", [1, 100])
def test_edge_case_rows_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, monkeypatch, hot_groups
):
    monkeypatch.setattr(frames, "HOT_GROUPS", hot_groups)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_text = generate_prose(1, 500_000)
    html_by_id = {
        1: LARGE_TEXT,
        3: LARGE_TEXT,
        2: LARGE_TEXT,
        None: LARGE_TEXT,
        4: LARGE_TEXT[1:] + "x",
        5: LARGE_TEXT[1:] + "x",
        6: None,
        7: "",
    }
    html_by_id |= {8: embedded_header, 9: long_text, 10: long_text}
    rows = [
        (page_id, None if page_id == 6 else "http://a/b c\r\nWARC-Type: x", html)
        for page_id, html in html_by_id.items()
    ]
    records_df = frames.stored(
        round_trip_warc(
            spark,
            tmp_path / "my archives",
            make_pages_df(spark, rows + rows[:2]),
            file_bytes=500,
        )
    )

    expected = []
    for page_id, url, html in rows + rows[:2]:
        payload = (html or "").encode()
        original_id = {1: 3, 2: 3, None: 3, 9: 10}.get(page_id)
        expected.append(
            {
                "page_id": page_id,
                "url": "http://a/b%20c%0D%0AWARC-Type:%20x" if url else "about:blank",
                "record_type": "revisit" if original_id else "response",
                "refers_to": original_id,
                "payload": None if original_id else payload,
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha1(payload).hexdigest(),
            }
        )
    assert_same_rows(warc.resolve_revisits(records_df).select(*expected[0]), expected)


def test_record_is_readable_by_offset_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    captured_at = datetime(2024, 3, 10, 2, 30, 0, 250_000, UTC)
    rows = [
        (page_id, f"http://a/{page_id}", LARGE_TEXT, captured_at)
        for page_id in range(40)
    ]
    pages_df = make_pages_df(
        spark, rows, "page_id bigint, url string, html string, captured_at timestamp"
    )
    records = {
        row["page_id"]: row
        for row in collect_dicts(
            round_trip_warc(spark, tmp_path / "archives", pages_df)
        )
    }
    archive_path = Path(records[7]["file"].removeprefix("file:"))
    offset = records[7]["offset"]
    gzip_member = archive_path.read_bytes()[offset : offset + records[7]["length"]]
    warc_header, http_header, *rest = (
        gzip.decompress(gzip_member).decode().split("\r\n\r\n")
    )
    assert warc_header.startswith(
        "WARC/1.1\r\nWARC-Type: revisit\r\n"
    ) and warc_header.endswith(f"Length: {len(http_header) + 4}")
    assert (
        f"WARC-Refers-To: {records[39]['record_id']}" in warc_header
        and "WARC-Date: 2024-03-10T02:30:00.25Z" in warc_header
    )
    assert rest == ["", ""] and records[7]["captured_at"] == captured_at

    shutil.copy(archive_path, archive_path.with_name("of-a-lost-attempt.warc.gz"))
    assert (
        warc.read_archives(
            warc.list_archives(spark, str(tmp_path / "archives"))
        ).count()
        == 40
    )


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    digest = hashlib.sha1(b"body")
    warcinfo = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    )
    revisit_template = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    content = gzip.compress(
        warcinfo + revisit_template % base64.b32encode(digest.digest())
    )
    (tmp_path / "foreign.warc.gz").write_bytes(content)
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    index_df = warc.resolve_revisits(build_capture_index(records_df))
    assert collect_tuples(index_df, "record_type", "payload_digest", "refers_to") == [
        ("revisit", digest.hexdigest(), None)
    ]
    (tmp_path / "foreign.warc.gz").write_bytes(content[:-9])
    with pytest.raises(PythonException, match="cut off"):
        records_df.collect()


def test_capture_index_is_globally_sorted_when_hot_url_spans_shards(spark, tmp_path):
    rng = random.Random(1)
    hosts = ["hot"] * 20 + [f"site{i}" for i in range(37)] + ["é", "ａ", "🙂"]
    rows = [
        (
            page_id,
            f"http://{rng.choice(hosts)}",
            rng.choice("aab"),
            at(rng.randrange(50)),
        )
        for page_id in range(900)
    ]
    pages_df = make_pages_df(
        spark,
        rows,
        "page_id bigint, url string, html string, captured_at timestamp_ntz",
    )
    index_df = build_capture_index(
        round_trip_warc(spark, tmp_path / "archives", pages_df, file_bytes=20_000),
        shard_captures=40,
    )
    expected, history_by_url = [], {}
    for position, (page_id, url, html, _) in enumerate(
        sorted(rows, key=lambda row: (row[1] + ")", row[3], row[0]))
    ):
        history = history_by_url.setdefault(url, [])
        expected.append(
            (
                position,
                page_id,
                len(history) + 1,
                html != history[-1] if history else None,
            )
        )
        history.append(html)
    assert (
        collect_tuples(index_df, "position", "page_id", "capture_no", "changed")
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert warc.resolve_revisits(
        build_capture_index(
            round_trip_warc(spark, tmp_path / "none", make_pages_df(spark, []))
        )
    ).isEmpty()


def test_query_matches_reference_sql(spark, given_tables):
    expected = run_sql(given_tables, queries.get_query_sql("archived_pages"))
    assert_same_rows(queries.archived_pages(spark, given_tables), expected)
