"""Archives read back record by record."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tapflow.llm.warc import parse_record, read_warc, warc_record, write_warc
from tapflow.session import new_run_dir

PAGE = "page_id long, url string, html string, digest string, leader long"


def expected(rows):
    held = {}
    for key, html in rows:
        if key is not None and len(html) >= 1000:
            held[html] = max(held.get(html, key), key)
    found = []
    for key, html in rows:
        leader = held.get(html)
        refers_to = leader if key is not None and leader is not None and leader != key else None
        found.append((key, "response" if refers_to is None else "revisit", refers_to, len(html), hashlib.sha1(html).hexdigest()))
    return sorted(found, key=str)


def check(pages, **options):
    folder = new_run_dir(pages.sparkSession, "test_warc")
    manifest = write_warc(pages, folder, **options)
    records = read_warc(pages.sparkSession, folder)
    found = [(r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records.collect()]
    assert sorted(found, key=str) == expected([(r.page_id, (r.html or "").encode()) for r in pages.collect()])
    return manifest.orderBy("file").collect()


def test_stored_pages_roll_and_repeat(pages):
    first = check(pages, file_bytes=60_000, shard_bytes=400_000)
    again = check(pages.repartition(5), file_bytes=60_000, shard_bytes=400_000)
    assert first == again and len(first) > len({f.shard for f in first}) > 1


def test_odd_rows(spark):
    big = "ä" * 600
    rows = [(1, "http://a/", big), (2, None, big), (3, "x y\nz", big), (3, "again", big), (None, "n", big), (4, "", None),
            (5, "u", ""), (6, "u", "small"), (7, "u", "small"), (8, "u", "a" * 3_000_000), (8, "v", "other")]
    check(spark.createDataFrame([(*r, "d", 1) for r in rows], PAGE))
    assert check(spark.createDataFrame([], PAGE)) == []


def test_damage_is_noticed():
    record = gzip.decompress(warc_record(1, "http://a/", b"payload", "2024-01-01T00:00:00Z"))
    assert parse_record(record)[-2:] == (7, hashlib.sha1(b"payload").hexdigest())
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"payload", b"pavload"))
