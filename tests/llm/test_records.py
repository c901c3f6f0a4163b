"""Archive conversion and preference formatting. Archives and chats are made up for the tests."""

from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from riskframe.llm import archives
from riskframe.llm.preferences import conversations, format_preferences

V1 = b"1 0 Made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def _arc(version, records, cut=0):
    middle = b" 200 - - 0 x.arc" if version is V2 else b""
    out = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain%s %d\n%s\n" % (middle, len(version), version)
    for url, body in records:
        out += b"%s 10.0.0.1 19990203040506 text/html%s %d\n%s\n" % (url, middle, len(body), body)
    return out[:len(out) - cut]


PAYLOADS = [b"<p>one</p>", b"", "WARC/1.1\r\n\r\nü".encode(), b"\xff\x00\r\n\r\n\r\n\r\nbytes", b"<p>one</p>", b""]


@pytest.mark.parametrize("version", [V1, V2])
def test_archives_survive_the_conversion(spark, tmp_path, version):
    head = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    content = _arc(version, [(b"http://a.example/%d" % i, head + p) for i, p in enumerate(PAYLOADS)])
    files = spark.createDataFrame([("x.arc", bytearray(content)), ("none", None), ("empty", bytearray())],
                                  "path string, content binary")
    records = archives.read_arc(files)
    number = F.regexp_extract("url", r"(\d+)$", 1).cast("int")
    archives.write_warc(archives.link_revisits(records, number), str(tmp_path / "warc"), records_per_file=2)
    found = {int(r.url[-1]): r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        r, last = found[i], max(j for j, p in enumerate(PAYLOADS) if p == payload)
        assert r.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert (r.date, bytes(r.http_head)) == ("1999-02-03T04:05:06Z", head)
        assert r.record_type == ("response" if i == last else "revisit")
        assert r.refers_to == (None if i == last else found[last].record_id)
        assert (r.payload and bytes(r.payload)) == (payload if i == last else None) or payload == b""


def test_damaged_archives():
    records = list(archives.arc_records("x", _arc(V1, [(b"dns:a.example", b"1.2.3.4"), (b"http://b.example/a b", b"0123456789")], cut=6)))
    assert [(r["url"], r["payload"], r["truncated"]) for r in records] == [
        ("dns:a.example", b"1.2.3.4", False), ("http://b.example/a b", b"01234", True)]
    assert list(archives.arc_records("x", b"no header here\n\n")) == []
    assert archives.iso_date("2001") == "2001-01-01T00:00:00Z"


def test_small_payloads_need_not_become_revisits(spark):
    files = spark.createDataFrame([("x", bytearray(_arc(V1, [(b"http://a/1", b"aa"), (b"http://a/2", b"aa")])))],
                                  "path string, content binary")
    linked = archives.link_revisits(archives.read_arc(files), F.col("url"), min_bytes=3)
    assert linked.filter("refers_to is not null").count() == 0


def _text(segments):
    return "".join(s.text for s in segments)


def test_preferences_share_the_prompt(spark):
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("assistant", "go away"), ("user", None)
    pairs = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, [a, b, a, b], [a, b, a]), (4, None, [a]), (5, [b], [c]),
             (6, [d, b], [d, (None, "x")])]
    table = spark.createDataFrame(pairs, "id long, chosen array<struct<role:string,text:string>>, "
                                         "rejected array<struct<role:string,text:string>>")
    render = lambda turns: "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns or [])
    found = {r.id: r for r in format_preferences(table).collect()}
    assert {i: r.shared_turns for i, r in found.items()} == {1: 1, 2: 2, 3: 3, 4: 0, 5: 0, 6: 1}
    for i, chosen, rejected in pairs:
        assert found[i].prompt + _text(found[i].chosen) == render(chosen)
        assert found[i].prompt + _text(found[i].rejected) == render(rejected)
    assert [(s.text, s.trained) for s in found[1].rejected] == [("<|im_start|>assistant\n", False), ("go away<|im_end|>\n", True)]
    assert not any(s.trained for s in found[4].rejected)
    assert format_preferences(table.limit(0)).count() == 0


def test_conversations_are_gathered_in_order(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 2, "user", None), (None, 0, "user", "x")]
    found = conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.id, [tuple(t) for t in r.turns]) for r in found] == [(1, [("user", "a"), ("assistant", "b"), ("user", None)])]
