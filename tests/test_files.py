"""Round trips at the file boundary, on made-up files."""

import glob
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from obsflow.sources import files as fsrc

FILES = [
    ("d/a/x.txt", b"x\r\nyy\n\nz\n"),
    ("d/a/empty.txt", b""),
    ("d/b/bin.bin", b"\x00\xff"),
    ("d/b/_hidden.txt", b"hidden\n"),
    ("d/b/.dot.txt", b"dot\n"),
    ("d/c/noend.txt", "café\rlast".encode()),
    ("d/c/copy.txt", b"x\r\nyy\n\nz\n"),
]


def write_all(spark, folder):
    df = spark.createDataFrame(FILES, "path string, content binary")
    assert fsrc.write_files(df, folder) == len(FILES)


def test_line_offsets_count_bytes_per_file(spark, scratch):
    write_all(spark, scratch)
    got = sorted(tuple(r) for r in fsrc.scan_line_offsets(spark, scratch).collect())
    assert got == [("d/a/x.txt", 0, "x"), ("d/a/x.txt", 3, "yy"), ("d/a/x.txt", 6, ""), ("d/a/x.txt", 7, "z"),
                   ("d/c/copy.txt", 0, "x"), ("d/c/copy.txt", 3, "yy"), ("d/c/copy.txt", 6, ""),
                   ("d/c/copy.txt", 7, "z"), ("d/c/noend.txt", 0, "café"), ("d/c/noend.txt", 6, "last")]


def test_line_readers_agree(spark, scratch):
    write_all(spark, scratch)
    split = sorted(tuple(r) for r in fsrc.scan_lines(spark, scratch).collect())
    whole = fsrc.scan_unsplit_lines(spark, scratch)
    assert sorted((r["path"], r["line"]) for r in whole.collect()) == split
    numbered = sorted((r["line_no"], r["line"]) for r in whole.filter(F.col("path") == "d/a/x.txt").collect())
    assert numbered == [(0, "x"), (1, "yy"), (2, ""), (3, "z")]


def test_whole_files_keep_empty_and_binary_files(spark, scratch):
    write_all(spark, scratch)
    got = {r["path"]: (bytes(r["content"]), r["size"]) for r in fsrc.scan_whole_files(spark, scratch).collect()}
    visible = {p: (c, len(c)) for p, c in FILES if not os.path.basename(p).startswith(("_", "."))}
    assert got == visible


def test_readers_agree_on_bytes_that_are_not_utf8(spark, scratch):
    # Made-up binary content in a .txt file, with line breaks among invalid UTF-8 bytes.
    blob = b"\x1f\x8b\x00\xff\nab\xc3\x28cd\r\n\xe2\x82\nend"
    df = spark.createDataFrame([("d/bin.txt", blob)], "path string, content binary")
    fsrc.write_files(df, scratch)
    split = sorted(r["line"] for r in fsrc.scan_lines(spark, scratch).collect())
    offsets = fsrc.scan_line_offsets(spark, scratch).collect()
    whole = sorted(r["line"] for r in fsrc.scan_unsplit_lines(spark, scratch).collect())
    assert split == sorted(r["line"] for r in offsets) == whole
    assert len(split) == 4 and sorted(r["offset"] for r in offsets) == [0, 5, 13, 16]


def test_copy_by_offset_parts_concatenate_in_offset_order(spark, scratch):
    write_all(spark, os.path.join(scratch, "in"))
    for reducers in (1, 3):
        out = os.path.join(scratch, f"copy-{reducers}")
        fsrc.copy_by_offset(spark, os.path.join(scratch, "in"), out, reducers)
        parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
        offsets = []
        for name in parts:
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                offsets += [int(line.split("\t", 1)[0]) for line in fh.read().split("\n") if line]
        assert offsets == sorted(offsets) and len(offsets) == 10


def test_blank_last_line_is_kept(spark):
    texts = spark.createDataFrame([("a", "a\n\n"), ("b", "a\r\n\r\n"), ("c", "x\n"), ("d", "\n"), ("e", "")],
                                  "path string, text string")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in fsrc.split_text_lines(texts).collect())
    assert got == [("a", 0, "a"), ("a", 1, ""), ("b", 0, "a"), ("b", 1, ""), ("c", 0, "x"), ("d", 0, "")]


def test_large_files_split_across_tasks_but_unsplit_reader_keeps_them_whole(spark, scratch):
    # Made-up file of numbered lines, large enough to span several input splits.
    lines = [f"line {i:06d} " + "x" * (i % 50) for i in range(20000)]
    data = ("\n".join(lines) + "\n").encode()
    fsrc.write_files(spark.createDataFrame([("big/data.txt", data)], "path string, content binary"), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split = fsrc.scan_lines(spark, scratch)
        assert split.rdd.getNumPartitions() > 1
        assert sorted(r["line"] for r in split.collect()) == sorted(lines)
        whole = fsrc.scan_whole_text(spark, scratch)
        assert whole.count() == 1
        numbered = fsrc.scan_unsplit_lines(spark, scratch).orderBy("line_no").collect()
        assert [r["line"] for r in numbered] == lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_readers_return_file_names_as_written(spark, scratch):
    names = ["d/a b/x y.txt", "d/p%20q/r+s.txt", "d/é/ü.txt"]
    df = spark.createDataFrame([(n, b"1\n") for n in names] + [("d/a b/empty.txt", b"")], "path string, content binary")
    fsrc.write_files(df, scratch)
    assert sorted(r["path"] for r in fsrc.scan_lines(spark, scratch).collect()) == sorted(names)
    assert sorted(r["path"] for r in fsrc.scan_unsplit_lines(spark, scratch).collect()) == sorted(names)
    assert sorted(r["path"] for r in fsrc.scan_line_offsets(spark, scratch).collect()) == sorted(names)
    whole = {r["path"]: r["size"] for r in fsrc.scan_whole_files(spark, scratch).collect()}
    assert whole == {**{n: 2 for n in names}, "d/a b/empty.txt": 0}


def test_write_files_refuses_paths_outside_the_folder(spark, scratch):
    import pytest

    for bad in ("../outside.txt", "/abs/file.txt", "d/../../x.txt"):
        df = spark.createDataFrame([(bad, b"x")], "path string, content binary")
        with pytest.raises(Exception, match="inside the folder"):
            fsrc.write_files(df, os.path.join(scratch, "target"))
    assert not os.path.exists(os.path.join(scratch, "outside.txt"))


def test_offsets_of_files_read_in_several_ranges(spark, scratch):
    rng = random.Random(4)
    data = {f"f{k}.txt": b"".join(b"x" * rng.randint(0, 90) + "é".encode() * rng.randint(0, 3) + rng.choice([b"\n", b"\r\n", b"\r\n", b"\r"])
                                  for _ in range(n)) + tail for k, (n, tail) in enumerate([(3000, b""), (900, b"no end"), (2, b"\r"), (0, b"")])}
    for name, content in data.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(content)
    expected = Counter()
    for name, content in data.items():
        at = 0
        for line in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", content):
            expected[name, at, line.rstrip(b"\r\n").decode()] += 1
            at += len(line)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = fsrc.scan_line_offsets(spark, scratch)
        assert Counter(map(tuple, found.collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_first_lines_of_many_files_fill_several_parts(spark, scratch):
    for k in range(400):
        with open(os.path.join(scratch, f"{k}.txt"), "w", encoding="utf-8") as f:
            f.write(f"only line {k}\n")
    fsrc.copy_by_offset(spark, scratch, f"{scratch}/out", reducers=4)
    parts = [sum(1 for _ in open(p, encoding="utf-8")) for p in sorted(glob.glob(f"{scratch}/out/part-*"))]
    assert sum(parts) == 400 and sum(n > 0 for n in parts) == 4
