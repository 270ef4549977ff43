import gzip
import hashlib

from stellate.llm.warc import EMPTY_MEMBER, read_archives, render_record, salvage, write_archives

PAGE = "page_id long, url string, html string"
LARGE = "<p>gr\u00fc\u00dfe</p>" * 200


def records(n):
    return [render_record(i, f"http://site.example/{i}", f"page {i} ".encode() * (i + 1), None) for i in range(n)]


def names(found):
    return [f.fields["warc-record-id"] if f.error is None else f.error for f in found]


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/x y\r\nz", LARGE), (5, None, LARGE), (3, "http://b.example", LARGE), (4, "", None),
            (6, "u", ""), (7, "u", "small"), (8, "u", "small"), (9, "u", "\r\n\r\nWARC/1.0\r\n\x1f\u0000 \U0001f600"), (None, "u", "x" * 2000)]
    write_archives(spark.createDataFrame(rows, PAGE).repartition(3), f"{tmp_path}/out")
    found = read_archives(spark, f"{tmp_path}/out").collect()
    assert [r for r in found if r.error] == []
    by_id = {r.record_id.removeprefix("<urn:page:").removesuffix(">"): r for r in found}
    assert len(found) == len(by_id) == len(rows)
    for page, _, html in rows:
        r, payload = by_id[str(page or "")], (html or "").encode()
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        if page in (1, 3):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:5>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_records_after_damage_are_recovered():
    """The damage is made up: a flipped byte, a cut member, foreign bytes between records."""
    members = [gzip.compress(r) for r in records(6)]
    flipped = bytearray(members[1])
    flipped[len(flipped) // 2] ^= 0xFF
    data = b"".join([members[0], bytes(flipped), members[2], EMPTY_MEMBER, members[3][:40], members[4], b"noise", members[5]])
    found = list(salvage(data))
    good = [f for f in found if f.error is None]
    assert names(good) == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    gaps = [data[f.offset:f.offset + f.length] for f in found if f.error]
    assert gaps == [bytes(flipped), members[3][:40], b"noise"]


def test_plain_files_are_salvaged_at_version_lines():
    one, two, three = records(3)
    wrong = two.replace(b"page 1 ", b"page 2 ", 1)  # made up: the payload no longer fits its digest
    found = list(salvage(one + wrong + three))
    assert names(found) == ["<urn:page:0>", "wrong payload digest", "<urn:page:2>"]
    assert (found[1].offset, found[1].length) == (len(one), len(wrong))


def test_good_records_of_a_damaged_member_are_kept():
    """The damage is made up: a payload that no longer fits its digest, and a file that ends too early."""
    one, two, three, four = records(4)
    member = gzip.compress(one + two.replace(b"page 1 ", b"page 2 ", 1) + three)
    found = list(salvage(member + gzip.compress(four)))
    assert names(found) == ["<urn:page:0>", "wrong payload digest", "<urn:page:2>", "<urn:page:3>"]
    assert {(f.offset, f.length) for f in found[:3]} == {(0, len(member))}
    many = gzip.compress(b"".join(records(60)))
    *kept, gap = names(salvage(many[:len(many) // 2]))
    assert len(kept) > 5 and kept == [f"<urn:page:{i}>" for i in range(len(kept))]
    assert gap == "truncated gzip member"
