import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from defectlens.llm.queries import archived_pages
from defectlens.llm.warc import (
    ArchiveConfig,
    with_capture_history,
    read_index,
    read_records,
    write_archive,
)
from defectlens.llm.warc_records import decode_record, encode_record
from tests.llm.corpus import create_df, generate_text, write_corpus
from tests.support import collect_sorted_rows


def test_duplicate_payloads_of_100_bytes_become_revisits_and_edge_cases_round_trip(
    spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "a" * 99
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    expected = [
        (3, "http://a.test/", at_threshold, None),
        (3, "http://a.test/", at_threshold, 3),
        (9, "http://b.test/\r\nWARC-Type: x é\0", at_threshold, 3),
        (None, None, at_threshold, 3),
        (4, "", below_threshold, None),
        (5, "no scheme", below_threshold, None),
        (6, None, None, None),
        (7, "http://c.test", embedded_header, None),
        (-8, "http://c.test", generate_text(1, 300_000), None),
    ]
    data_dir = write_corpus(tmp_path, pages=[row[:3] for row in expected])

    actual = collect_sorted_rows(archived_pages(spark, data_dir).drop("index_position"))

    def make_expected_row(
        page_id: int, html: str | None, original_page_id: int | None
    ) -> tuple:
        payload = (html or "").encode()
        record_type = "revisit" if original_page_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_page_id,
        )

    assert Counter(actual) == Counter(
        make_expected_row(row[0], *row[2:]) for row in expected
    )


def test_index_sorts_all_captures_by_url_key_and_timestamp(spark, tmp_path):
    url_keys = {
        "https://WWW.b.test/Page?y=2&x=1#top": "test,b)/page?x=1&y=2",
        "http://b.test/page?x=1&y=2": "test,b)/page?x=1&y=2",
        "http://b.test": "test,b)/",
        **{f"http://m.a.test/{n}": f"test,a,m)/{n}" for n in range(12)},
    }
    urls = random.Random(1).choices(
        list(url_keys), [10] + [1] * (len(url_keys) - 1), k=600
    )
    pages_df = create_df("pages", ((n, url, f"page {n}") for n, url in enumerate(urls)))
    path = str(tmp_path)
    capture_time = F.timestamp_seconds(F.col("page_id") * 37 % 101 - 50)

    write_archive(
        pages_df,
        path,
        capture_time,
        ArchiveConfig(file_bytes=10_000, captures_per_range=40),
    )
    index_df = read_index(spark, path)

    sorted_page_ids = sorted(
        range(600), key=lambda n: (url_keys[urls[n]], n * 37 % 101, n)
    )
    assert collect_sorted_rows(
        read_records(index_df, path), "position", "page_id", "payload"
    ) == [
        (position, n, f"page {n}".encode())
        for position, n in enumerate(sorted_page_ids)
    ]
    capture_counts = Counter(url_keys[url] for url in urls)
    assert collect_sorted_rows(
        with_capture_history(index_df), "url_key", "capture_number", "n_captures"
    ) == [
        (key, n + 1, total)
        for key, total in sorted(capture_counts.items())
        for n in range(total)
    ]
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert len(file_contents) > 10
    assert sum(content.count(b"WARC/1.1\r\n") for content in file_contents) == 600


def test_decode_rejects_truncated_record():
    # Deliberately truncate the record.
    truncated = gzip.compress(gzip.decompress(encode_record({}, b"payload", 7))[:-6])
    with pytest.raises(ValueError, match="not a complete"):
        decode_record(truncated)
