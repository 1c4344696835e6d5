import hashlib

import zstandard
from pyspark.sql import functions as F

from transitkit.llm.files import opened
from transitkit.llm.web_archives import SeekableWriter, frames_of, read_archives, read_frame, records, write_archives

LONG = "<p>" + "é" * 60


def test_round_trip(spark, tmp_path):
    rows = [(5, "http://a.example/x y", LONG), (3, None, LONG), (9, "u", LONG), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
            (None, "u", "a\r\n\r\nb"), (8, "u", LONG + "!"), (2, "v", "z" * 3_000_000), (11, "v", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    index = write_archives(pages, str(tmp_path))
    firsts = {5: 3, 9: 3, 11: 2}
    want = {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                "revisit" if i in firsts else "response", firsts.get(i)) for i, _, h in rows}
    assert {r[0]: tuple(r[1:]) for r in read_archives(index).collect()} == want
    for r in index.collect():  # each record by itself, through the index
        with opened(r.path) as file:
            frame = read_frame(file, r.frame_start, r.frame_bytes)
        assert len(list(records(frame[r.record_start:r.record_start + r.record_bytes]))) == 1


def test_files_are_plain_zstandard_too(tmp_path):
    with open(tmp_path / "x.zst", "wb") as file:
        writer = SeekableWriter(file, frame_bytes=10)
        places = [writer.add(x) for x in (b"abcd", b"efgh", b"ijkl", b"m" * 50)]
        writer.finish()
    assert places == [(0, 0), (0, 4), (1, 0), (2, 0)]
    with open(tmp_path / "x.zst", "rb") as file:
        assert [size for _, _, size in frames_of(file)] == [8, 4, 50]
        file.seek(0)
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"abcdefghijkl" + b"m" * 50


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path))).count() == 0
