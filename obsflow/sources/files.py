"""Readers and writers at the file boundary: lines, byte offsets, whole files.

Lines end at LF, CR or CRLF and a final terminator starts no empty line, as in Hadoop's
line reader, which ``spark.read.text`` uses.  File names (after the last '/') starting with
'_' or '.' are hidden and skipped by every reader.  ``path`` columns are relative to the
folder that was read.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.stations import side_table
from obsflow.session import local_path, make_dirs
from obsflow.sources.text import write_tsv

# One trailing line terminator, and any terminator inside a text.  Java's '$' also matches
# before a final line break, so patterns here and in the line layouts anchor with '\z'.
FINAL_TERMINATOR = "(\\r\\n|\\r|\\n)\\z"
TERMINATOR = "\\r\\n|\\r|\\n"


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a folder, as Spark reports file paths under it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _relative(spark: SparkSession, root: str, file_path: F.Column) -> F.Column:
    """The part of a file URI after the folder ``root``, whatever form the scheme takes
    ('file:/x', 'file:///x', 'hdfs://host/x')."""
    base = urlparse(qualified(spark, root)).path.rstrip("/") + "/"
    pos = F.instr(file_path, base)
    return F.when(pos > 0, file_path.substr(pos + F.lit(len(base)), F.lit(1 << 30))).otherwise(file_path)


def _decoded(uri: F.Column) -> F.Column:
    """A percent-encoded file URI as plain text.  File scans report paths encoded (a space as
    %20, '%' as %25) while keeping '+', which form decoding would turn into a space, so '+' is
    escaped first."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _visible(path: F.Column) -> F.Column:
    name = F.regexp_extract(path, "([^/]*)\\z", 1)
    return ~(name.startswith("_") | name.startswith("."))


def _name_filter(path: F.Column, suffix: str | None) -> F.Column:
    cond = _visible(path)
    if suffix:
        cond = cond & path.endswith(suffix)
    return cond


def write_files(df: DataFrame, root: str, path_col: str = "path", content_col: str = "content") -> int:
    """Write each row's bytes to ``root/<path>``; returns the number of files written.

    Runs as a distributed job: each task writes its rows through Arrow's file systems, so
    ``root`` may be a local or shared path or a URI Arrow supports (s3://, gs://, hdfs://).
    Each file is written under a hidden temporary name and then moved into place, so a
    retried task rewrites whole files and readers never see partial ones.  Paths must be
    relative and may not climb out of ``root``.
    """
    target = local_path(root) if root.startswith("file:") else root

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
        for pdf in batches:
            sizes = []
            for rel, content in zip(pdf[path_col], pdf[content_col]):
                if rel.startswith("/") or ".." in rel.split("/"):
                    raise ValueError(f"file path must stay inside the folder: {rel!r}")
                full = base.rstrip("/") + "/" + rel
                folder, name = full.rsplit("/", 1)
                filesystem.create_dir(folder, recursive=True)
                tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                data = bytes(content) if content is not None else b""
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, full)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf[path_col].astype(str), "size": pd.Series(sizes, dtype="int64")})

    make_dirs(df.sparkSession, root)
    written = df.select(path_col, content_col).mapInPandas(write, "path string, size long")
    return written.count()


def scan_lines(spark: SparkSession, root: str, suffix: str | None = ".txt") -> DataFrame:
    """One row per line of every visible file under ``root``, files split across tasks."""
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    rel = _relative(spark, root, _decoded(F.col("_metadata.file_path")))
    return df.select(rel.alias("path"), F.col("value").alias("line")).filter(_name_filter(F.col("path"), suffix))


def scan_whole_text(spark: SparkSession, root: str, suffix: str | None = ".txt") -> DataFrame:
    """One row per non-empty visible file: path and its whole text, read in one task."""
    df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    rel = _relative(spark, root, _decoded(F.col("_metadata.file_path")))
    return df.select(rel.alias("path"), F.col("value").alias("text")).filter(_name_filter(F.col("path"), suffix))


def split_text_lines(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode whole texts into (path, line_no, line); a final terminator starts no line."""
    body = F.regexp_replace(F.col(text_col), FINAL_TERMINATOR, "")
    parts = F.when(F.length(F.col(text_col)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, TERMINATOR, -1)
    )
    return texts.select("path", F.posexplode(parts).alias("line_no", "line")).select(
        "path", F.col("line_no").cast("bigint"), "line"
    )


def scan_unsplit_lines(spark: SparkSession, root: str, suffix: str | None = ".txt") -> DataFrame:
    """Lines numbered in file order, each file read whole by one task."""
    return split_text_lines(scan_whole_text(spark, root, suffix))


_LINE = re.compile(rb"([^\r\n]*)(\r\n|\r|\n)")


def _offsets(batches):
    """Lines of text pieces that end at LF, with offsets counted from the start of their byte range."""
    place, at = None, 0
    for pdf in batches:
        paths, ranges, offsets, lines = [], [], [], []
        for path, start, piece in zip(pdf["path"], pdf["range_start"], pdf["piece"]):
            if place != (path, start):
                place, at = (path, start), 0
            piece = bytes(piece) + b"\n"
            # Nearly every piece is one line; carriage returns inside it end lines of their own.
            for m in _LINE.finditer(piece):
                paths.append(path)
                ranges.append(start)
                offsets.append(at + m.start())
                lines.append(m.group(1).decode("utf-8", errors="replace"))
            at += len(piece)
        yield pd.DataFrame({"path": paths, "range_start": pd.Series(ranges, dtype="int64"),
                            "offset": pd.Series(offsets, dtype="int64"), "line": lines})


def copy_by_offset(spark: SparkSession, root: str, out: str, reducers: int | None = None, suffix: str | None = ".txt") -> None:
    """Identity copy: every line of every file as 'offset<TAB>line', in offset order.

    Lines of different files with equal offsets interleave.  The sort is range-partitioned;
    the parts concatenate in offset order.  ``reducers`` is their number, by default the
    session's number of shuffle partitions.  Every file has a line at offset 0, so ranges are cut
    on a hash of the line too, and the first lines of many files fill more than one part.
    """
    lines = scan_line_offsets(spark, root, suffix).select("offset", F.xxhash64("path", "line").alias("tie"), "line")
    parts = reducers or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(parts, "offset", "tie").sortWithinPartitions("offset", "tie")
    write_tsv(ordered, out, ["offset", "line"])


def scan_line_offsets(spark: SparkSession, root: str, suffix: str | None = ".txt") -> DataFrame:
    """(path, offset, line): each line with the byte offset of its start in its own file.

    Spark reads large files in byte ranges, a line belonging to the range where it begins.  Lines
    are counted from the start of their range, and ranges after the first of a file add the length
    of those before, which a first pass sums up for files of several ranges only.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    pieces = text.select(
        _relative(spark, root, _decoded(F.col("_metadata.file_path"))).alias("path"), F.col("value").cast("binary").alias("piece"),
        F.col("_metadata.file_block_start").alias("range_start"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("in_ranges")).filter(_name_filter(F.col("path"), suffix))
    sizes = pieces.where("in_ranges").groupBy("path", "range_start").agg(F.sum(F.octet_length("piece") + 1).alias("bytes"))
    before = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    starts, _ = side_table(sizes.select("path", "range_start", F.sum("bytes").over(before).alias("before")), row_bytes=1024)
    lines = pieces.select("path", "range_start", "piece").mapInPandas(_offsets, "path string, range_start long, offset long, line string")
    return lines.join(starts, ["path", "range_start"], "left").select(
        "path", (F.col("offset") + F.coalesce("before", F.lit(0))).alias("offset"), "line")


def scan_whole_files(spark: SparkSession, root: str, suffix: str | None = None) -> DataFrame:
    """One row per visible file: path, all its bytes and its size; zero-byte files are kept.

    File scans skip zero-length files, so those are found as the files of the folder's
    listing (Spark's own file index, taken in one call) that the scan did not return, with
    an anti-join, and added with empty content.
    """
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = scan.select(_relative(spark, root, F.col("path")).alias("path"), "content",
                        F.col("length").alias("size"))
    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "file string")
    empties = listed.select(_relative(spark, root, _decoded(F.col("file"))).alias("path")) \
        .join(files.select("path"), "path", "left_anti") \
        .select("path", F.lit(b"").cast("binary").alias("content"), F.lit(0).cast("bigint").alias("size"))
    return files.unionByName(empties).filter(_name_filter(F.col("path"), suffix))
