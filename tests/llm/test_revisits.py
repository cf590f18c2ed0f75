"""Revisits of a made-up archive."""

import datetime as dt

from changetide.llm.revisits import resolve_revisits


def test_revisits(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    tag = lambda t, **more: {"ETag": t, **more}
    rows = [
        (1, "response", "http://A.com:80/x?b=1&a=2#top", at(1, 1), tag("1", **{"Content-Length": "9", "Date": "old"})),
        (2, "revisit", "https://a.com/x/?a=2&b=1", at(1, 1), tag("1")),
        (3, "revisit", "http://a.com/x?a=2&b=1", at(3, 1), {"etag": "W/1", "content-length": "0", "date": "new"}),
        (4, "response", "http://a.com/x?a=2&b=1", at(3, 2), tag("2")),
        (5, "revisit", "http://a.com/x?a=2&b=1", at(3, 3), tag("1")),
        (6, "revisit", "http://a.com/x?a=2&b=1", at(4, 3), tag("2")),
        (6, "revisit", "http://a.com/x?a=2&b=1", at(4, 3), tag("2")),
        (7, "revisit", None, at(4, 3), None),
        (8, "revisit", "http://b.com", None, tag("2")),
        (9, "revisit", "http://a.com/x?a=2&b=1", at(5, 3), None),
    ]
    schema = "record_id long, type string, url string, captured_at timestamp, headers map<string,string>, page int"
    records = spark.createDataFrame([(*r, 0) for r in rows], schema)
    got = sorted(resolve_revisits(records).collect(), key=lambda r: r.record_id)
    assert [(r.record_id, r.refers_to, r.outcome) for r in got] == [
        (2, None, "no response"), (3, 1, "resolved"), (5, None, "validator differs"), (6, 4, "resolved"),
        (6, 4, "resolved"), (7, None, "no response"), (8, None, "no response"), (9, None, "validator differs"),
    ]
    assert got[1].headers == {"etag": "W/1", "content-length": "9", "date": "new"}
    assert resolve_revisits(records.limit(0)).count() == 0
