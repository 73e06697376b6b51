import hashlib

from vitalake.llm.warc import archive_round_trip, assemble_captures, read_records, write_archives
from vitalake.session import new_workspace

SCHEMA = "page_id long, url string, html string, digest string, first int"
LONG = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n</p>" * 3
PAGES = [
    (1, "http://a.example/", "tiny"), (2, "http://b.example/", "tiny"), (3, None, None), (4, "http://c.example/\r\nX: y", ""),
    (9, "http://d.example/", LONG), (5, "http://e.example/", LONG), (7, "http://f.example/", LONG), (8, "http://g.example/", LONG + "x"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES + PAGES[:1]], SCHEMA)
    found = {r["page_id"]: tuple(r)[1:] for r in archive_round_trip(pages).collect()}
    expected = {}
    for page_id, _, html in PAGES:
        raw = (html or "").encode()
        again = html == LONG and page_id != 5
        expected[page_id] = (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 5 if again else None)
    assert found == expected
    assert archive_round_trip(pages.where("false")).count() == 0


def test_captures_hold_payload_and_records(spark):
    path = new_workspace(spark, "warc-test")
    write_archives(spark.createDataFrame([(*p, "x", 1) for p in PAGES], SCHEMA), path)
    captures = assemble_captures(read_records(spark, path)).collect()
    assert len(captures) == len(PAGES)
    bodies = {c["metadata"]["block"].strip(): c["response"]["payload"] for c in captures}
    assert bytes(bodies["page-id: 5"]) == LONG.encode() and bodies["page-id: 9"] is None
    assert all(c["request"]["block"].startswith("GET ") for c in captures)
