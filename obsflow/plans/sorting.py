"""Sorting and layout jobs: cleaning pass, hash and total-order sorts, secondary sort,
per-station outputs, top-k and container exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.operators import ordering
from obsflow.operators import records as rec
from obsflow.plans.observations import parsed_lines, sort_data_preprocess_rows
from obsflow.session import ensure_checkpoint_dir, join_path, new_work_dir
from obsflow.sources import sequence as seq
from obsflow.sources.tables import observation_lines, read_table, FILE_DROPS
from obsflow.sources.text import read_by_station, read_tsv, write_by_station, write_tsv

KEYED = [("temperature", "int"), ("line", "string")]


def sort_data_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning pass written as gzip block-compressed (int, text) SequenceFiles.

    Besides dropping replayed lines, which is the only shuffle, the pass is map-only.
    Returns the written rows, read back.
    """
    out = join_path(new_work_dir(spark, "preprocess"), "keyed")
    seq.write_sequence_file(sort_data_preprocess_rows(spark, root), out, "int", "string", codec="gzip")
    return seq.read_sequence_file(spark, out, KEYED)


def keyed_rows(spark: SparkSession, root: str, cleaned: str | None = None) -> DataFrame:
    """(temperature, line) to sort: the files of an earlier cleaning pass in the folder ``cleaned``,
    or else the valid lines of the tables."""
    return seq.read_sequence_file(spark, cleaned, KEYED) if cleaned else sort_data_preprocess_rows(spark, root)


def sorted_once(ordered: DataFrame) -> DataFrame:
    """Run a sort and keep its partitions and row order in the checkpoint folder, so that writing the
    files and reading the result do not each shuffle and sort the input."""
    ensure_checkpoint_dir(ordered.sparkSession)
    return ordered.checkpoint()


def sort_by_temperature_hash(spark: SparkSession, root: str, n: int | None = None, cleaned: str | None = None) -> DataFrame:
    """Hash-partitioned sort of the cleaned rows, written as gzip block-compressed SequenceFiles,
    one per partition.  Returns the sorted rows in the same layout."""
    ordered = sorted_once(ordering.partial_sort(keyed_rows(spark, root, cleaned), n))
    out = join_path(new_work_dir(spark, "hash-sort"), "sorted")
    seq.write_sequence_file(ordered, out, "int", "string", codec="gzip")
    return ordered


def sampled_splits(keyed: DataFrame, n: int) -> DataFrame:
    """Split points cutting the keys into ``n`` ranges, from a sample of keys."""
    return ordering.split_points(ordering.sample_keys(keyed), n)


def temperature_split_points(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Sampled range boundaries, also written as the partition file of the total-order sort."""
    splits = sampled_splits(sort_data_preprocess_rows(spark, root), n).orderBy("split_no").persist()
    seq.write_partition_file(splits, join_path(new_work_dir(spark, "splits"), "partition-file"))
    return splits


def sort_by_temperature_total_order(spark: SparkSession, root: str, n: int | None = None, cleaned: str | None = None) -> DataFrame:
    """Global sort: parts are temperature ranges, each sorted, so the written parts concatenate
    in ascending order.  Returns the sorted rows in the same order."""
    ordered = sorted_once(ordering.total_sort(keyed_rows(spark, root, cleaned), n))
    out = join_path(new_work_dir(spark, "total-sort"), "sorted")
    seq.write_sequence_file(ordered, out, "int", "string", codec="gzip")
    return ordered


def secondary_sort_by_year(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Valid readings laid out with each year in one partition, hottest first within a year."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = rec.distinct_lines(rec.parse_observations(lines).select("path", "line_no", "year", "temperature"))
    return ordering.secondary_sort(valid, n)


def max_temperature_secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """Hottest valid reading per year, written as 'year<TAB>temperature' lines."""
    valid = parsed_lines(spark, root, ["year", "temperature", "status"], dedupe=False)
    top = ordering.hottest_per_year(rec.filter_valid(valid))
    out = join_path(new_work_dir(spark, "secondary-sort"), "out")
    write_tsv(top, out, ["year", "temperature"], single_file_by="year")
    return read_tsv(spark, out, [("year", "int"), ("temperature", "int")])


def top_hottest_readings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k hottest valid readings, ties at the cut included, with their rank."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = rec.parse_observations(lines).select("path", "line_no", "station_id", "observed_ms", "temperature")
    return ordering.top_k_with_ties(valid, k).select(
        "path", "line_no", "station_id", "observed_ms", "temperature", "rank"
    )


def partition_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Every line of 15+ characters written under ``station_id=<id>/``, read back."""
    lines = rec.station_lines_of(rec.without_replays(observation_lines(spark, root).select("path", "line_no", "line")))
    out = join_path(new_work_dir(spark, "by-station"), "out")
    write_by_station(lines, out)
    return read_by_station(spark, out)


def sequence_file_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned rows as plain and gzip-block SequenceFiles; read the gzip ones back."""
    base = new_work_dir(spark, "roundtrip")
    seq.write_sequence_file(sort_data_preprocess_rows(spark, root), join_path(base, "plain"), "int", "string")
    plain = seq.read_sequence_file(spark, join_path(base, "plain"), KEYED)
    seq.write_sequence_file(plain, join_path(base, "gzip"), "int", "string", codec="gzip")
    return seq.read_sequence_file(spark, join_path(base, "gzip"), KEYED)


def container_file_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the total-order-sorted lines and the dropped files as gzip-block SequenceFiles.

    Returns one row per written container with its kind, record count and bytes read back.
    """
    base = new_work_dir(spark, "export")
    keyed = sort_data_preprocess_rows(spark, root)
    seq.write_sequence_file(ordering.total_sort(keyed), join_path(base, "sorted"), "int", "string", "gzip")
    drops = read_table(spark, root, FILE_DROPS).select("path", "content")
    seq.write_sequence_file(drops.repartition("path").sortWithinPartitions("path"),
                            join_path(base, "files"), "string", "binary", "gzip")
    sorted_back = seq.read_sequence_file(spark, join_path(base, "sorted"), KEYED)
    files_back = seq.read_sequence_file(spark, join_path(base, "files"), [("path", "string"), ("content", "binary")])
    return sorted_back.select(F.lit("sorted_lines").alias("kind"), F.col("temperature").cast("string").alias("key"),
                              F.octet_length("line").cast("bigint").alias("value_bytes")).unionByName(
        files_back.select(F.lit("files").alias("kind"), F.col("path").alias("key"),
                          F.octet_length("content").cast("bigint").alias("value_bytes")))


def write_station_tsv(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated station table as 'station_id<TAB>station_name' lines, read back."""
    from obsflow.plans.stations import dedupe_stations

    out = join_path(new_work_dir(spark, "tsv"), "stations")
    write_tsv(dedupe_stations(spark, root), out, ["station_id", "station_name"])
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))
