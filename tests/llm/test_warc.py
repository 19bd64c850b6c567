"""Archives written and read back; the pages are made up for the tests."""

import glob
import hashlib

import zstandard

from expworks.llm.warc import DICTIONARY_FRAME, archive_pages, read_archive, write_archive

BIG = "<p>" + "same words " * 30 + "</p>"
ROWS = [(1, "http://a/", BIG), (0, "http://b/\r\nX: y", BIG), (2, None, BIG), (2, None, BIG), (3, "u", None), (4, "u", ""), (5, "u", "tiny"),
        (6, "u", "tiny"), (7, "u", "P*M\x18\0\0\0\0é\r\n\r\n" * 40), (8, "u", "0123456789" * 200_000), (None, "u", "no id")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    write_archive(pages.repartition(3), str(tmp_path / "a"))
    got = {}
    for r in read_archive(spark, str(tmp_path / "a")).collect():
        got.setdefault(r.page_id, []).append(r)
    assert sorted(map(len, got.values())) == [1] * 9 + [2]
    for page_id, _, html in ROWS:
        data = (html or "").encode()
        for r in got[page_id]:
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 0) if page_id in (1, 2) else ("response", None))
            assert r.payload is None if r.refers_to is not None else bytes(r.payload) == data


def test_files_begin_with_the_dictionary_and_other_tools_can_read_them(spark, tmp_path):
    pages = spark.createDataFrame(ROWS[:6], "page_id long, url string, html string")
    write_archive(pages.coalesce(1), str(tmp_path / "a"))
    (name,) = glob.glob(str(tmp_path / "a" / "part-*"))
    data = open(name, "rb").read()
    assert data[:4] == DICTIONARY_FRAME
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    with reader.stream_reader(data, read_across_frames=True) as stream:
        assert stream.read().count(b"WARC/1.1\r\n") == 6


def test_whole_table_and_empty_table(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    assert archive_pages(spark, sf0001).count() == pages.count()
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []


def test_pages_that_hold_separators_and_archives(spark, tmp_path):
    # Most pages hold the start of a separator, and then a whole archive is put into a page of another.
    odd = "P*M\x18\x10\0\0\0"
    rows = [(i, "u", f"{odd}{i}{odd}" + "P*M\x18\0\0\0\0" * (i % 3)) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages.coalesce(2), str(tmp_path / "a"))
    assert {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, str(tmp_path / "a")).collect()} == {r[0]: r[2] for r in rows}
    files = [open(f, "rb").read() for f in glob.glob(str(tmp_path / "a" / "part-*"))]
    held = [(i, "u", data.decode("latin-1")) for i, data in enumerate(files * 20)]
    write_archive(spark.createDataFrame(held, "page_id long, url string, html string").coalesce(2), str(tmp_path / "b"), smallest=10**9)
    assert {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, str(tmp_path / "b")).collect()} == {r[0]: r[2] for r in held}
