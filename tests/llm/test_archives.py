"""Page archives: round trip, revisits and selected reads."""

import base64
import hashlib

from headway.llm.warc import read_records, write_archives


def test_archives_hold_every_page(spark, scratch_dir):
    pages = [(3, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example/", None),
             (4, "u\r\nX: y", ""), (5, "http://c.example/", "z" * 300_000), (None, "http://d.example/", "<p>é</p>")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    got = {r.page_id: r for r in read_records(index, scratch_dir).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1, 4: 2}
    chosen = read_records(index.filter("page_id = 5"), scratch_dir).collect()
    assert [r.page_id for r in chosen] == [5]
