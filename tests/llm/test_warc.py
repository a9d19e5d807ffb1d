import hashlib
from collections import defaultdict

import zstandard

from sparkbars.llm import warc
from sparkbars.llm.queries import web_archive
from tests.llm.corpus import base, each_scale, table


def expected_records(pages):
    """Per page: size, digest, type and page referred to."""
    last = defaultdict(int)
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    for page_id, payload in payloads.items():
        last[payload] = max(last[payload], page_id)
    return {
        page_id: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", last[p]) if len(p) >= 1000 and last[p] != page_id else ("response", None)))
        for page_id, p in payloads.items()
    }


def as_records(rows):
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows}


@each_scale
def test_archive_of_all_pages(spark, scale):
    pages = table(spark, scale, "pages")
    found = web_archive(spark, base(scale)).collect()
    assert len(found) == len(pages) and as_records(found) == expected_records(pages)


def test_copies_odd_rows_and_seeking(spark, tmp_path):
    # Made-up pages, with header-like text and line ends inside a payload.
    same, short = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + "é" * 600, "<p>short</p>"
    html = [same, short, None, "", same, short, same, "x" * 3_000_000]
    pages = [{"page_id": i, "url": None if i == 2 else f"http://a/é b\n{i}", "html": h, "digest": "extra"} for i, h in enumerate(html)]
    frame = spark.createDataFrame([tuple(p.values()) for p in pages], "page_id long, url string, html string, digest string")
    folder = tmp_path.as_uri()
    index = warc.write_archive(frame, folder)
    rows = warc.read_archive(folder, index).collect()
    assert len(rows) == len(pages) and as_records(rows) == expected_records(pages)
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in rows if r["record_type"] == "response"} == {
        p["page_id"]: p["html"] or "" for p in pages if p["page_id"] not in (0, 4)}
    for entry in index.collect():
        assert warc.read_page(folder, entry.asDict())["page_id"] == entry["page_id"]
    for bundle in tmp_path.glob("*.warc.zst"):
        raw = bundle.read_bytes()
        frames = warc.read_seek_table(raw)
        whole = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
        assert len(whole) == sum(size for _, size in frames) and whole.startswith(b"WARC/1.1\r\n")


def test_pages_without_identifiers_and_no_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(None, None, "y" * 2000), (5, None, "y" * 2000), (None, None, None), (5, None, "y" * 2000)]
    index = warc.write_archive(spark.createDataFrame(rows, schema), tmp_path.as_uri())
    found = warc.read_archive(tmp_path.as_uri(), index).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found if r["payload_bytes"]) == [
        (0, "revisit", 5), (5, "response", None), (5, "response", None)]
    empty = warc.write_archive(spark.createDataFrame([], schema), tmp_path.as_uri())
    assert warc.read_archive(tmp_path.as_uri(), empty).count() == 0
