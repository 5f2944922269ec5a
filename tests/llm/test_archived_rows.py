"""Pages that share an id, or have none, on pages made up for the test."""

from __future__ import annotations

from collections import Counter

from clickguard.llm import queries, warc


def test_every_row_is_archived_with_its_own_payload(spark, out_dir):
    long, other = "a" * 200_000, "b" * 150_000
    rows = [(1, long), (1, other), (2, "x"), (2, "y"), (3, "x"), (4, "y"), (None, "z"), (None, "x"), (None, None), (5, "same"), (5, "same")]
    pages = spark.createDataFrame([(page, "u", html) for page, html in rows], "page_id long, url string, html string")
    pages.write.parquet(f"{out_dir}/pages.parquet")
    found = queries.archived_pages(spark, out_dir).collect()
    expected = Counter((page, warc.digest((html or "").encode())) for page, html in rows)
    assert Counter((r.page_id, r.payload_digest) for r in found) == expected
    assert Counter(r.record_type for r in found) == {"response": 7, "revisit": 4}
