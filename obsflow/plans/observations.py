"""Jobs over observation lines alone: parsing, validation, maxima and quality reports.

Each job takes a session and the folder holding the input tables, and returns a DataFrame.
Replayed deliveries of a line count once: jobs that count lines dedupe on (path, line_no)
after narrowing to the columns they need, while jobs that only take maxima or distinct sets
skip that shuffle because duplicates cannot change their result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import observation as obs
from obsflow.operators import aggregates as agg
from obsflow.operators import records as rec
from obsflow.session import ensure_checkpoint_dir, join_path, new_work_dir, path_exists
from obsflow.sources.tables import observation_lines
from obsflow.sources.text import read_tsv, write_tsv


def parsed_lines(spark: SparkSession, root: str, columns: list[str], dedupe: bool = True) -> DataFrame:
    """Parsed observation lines narrowed to ``columns`` (plus the line key when deduping)."""
    parsed = rec.parse_observations(observation_lines(spark, root))
    if dedupe:
        keep = list(dict.fromkeys(rec.KEY + columns))
        return rec.distinct_lines(parsed.select(*keep))
    return parsed.select(*columns)


def parse_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observation table, one row per distinct line, never failing on bad input."""
    return parsed_lines(spark, root, ["path", "line_no", "station_id", "year", "observed_ms",
                                      "temperature", "quality", "status", "line"])


def classify_records(spark: SparkSession, root: str) -> DataFrame:
    """Status of every distinct line; malformed lines are also logged by the caller's job."""
    return rec.distinct_lines(rec.classify_records(observation_lines(spark, root)))


def filter_valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings only, with no range check."""
    cols = ["path", "line_no", "station_id", "year", "temperature", "quality"]
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    return rec.distinct_lines(rec.parse_observations(lines).select(*cols))


def flag_suspect(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with ``is_suspect`` for readings above 100.0 degrees."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = rec.distinct_lines(rec.parse_observations(lines).select("path", "line_no", "year", "temperature"))
    return rec.flag_suspect(valid)


def suspect_count(flagged: DataFrame) -> DataFrame:
    """The number of suspect rows, as a one-row report."""
    return flagged.agg(F.count_if("is_suspect").alias("over_100"))


def parse_lenient_readings(spark: SparkSession, root: str) -> DataFrame:
    """Year and reading of lines whose reading may lack its sign; 9999 and bad codes dropped."""
    return rec.distinct_lines(rec.parse_lenient_readings(observation_lines(spark, root)))


def parse_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Year and reading of every readable line, with no missing-value or quality check."""
    return rec.distinct_lines(rec.parse_raw_readings(observation_lines(spark, root)))


def max_temperature_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maximum of valid readings.  Maxima ignore replays, so no dedupe shuffle."""
    valid = parsed_lines(spark, root, ["year", "temperature", "status"], dedupe=False)
    return agg.max_by_year(rec.filter_valid(valid)).select("year", "max_temperature")


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-year valid maxima and record counters from one pass over the distinct lines."""
    parsed = parsed_lines(spark, root, ["year", "temperature", "status"])
    return agg.yearly_summary(parsed)


def max_temperature_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima of sign-tolerant readings; maxima ignore replays, so no dedupe."""
    return agg.max_by_year(rec.parse_lenient_readings(observation_lines(spark, root)))


def max_temperature_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima of unchecked readings, so a missing +9999 counts as 9999."""
    return agg.max_by_year(rec.parse_raw_readings(observation_lines(spark, root)))


def max_temperature_with_suspect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima over valid readings, suspect ones included."""
    return max_temperature_by_year(spark, root)


def record_counters(spark: SparkSession, root: str) -> DataFrame:
    """Total, missing, malformed and above-+1000 valid line counts, each line once."""
    return agg.counters_from_summary(yearly_summary(spark, root))


def missing_temperature_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Missing lines as a percentage of all lines."""
    return agg.missing_percentage(record_counters(spark, root))


def quality_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines per quality code, invalid lines included; short lines count under ''."""
    lines = rec.distinct_lines(
        observation_lines(spark, root).select("path", "line_no", obs.quality("line").alias("q"))
    )
    return lines.groupBy(F.coalesce("q", F.lit("")).alias("quality")).agg(F.count(F.lit(1)).alias("n"))


def yearly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per year and status, to watch data quality over time."""
    return agg.yearly_status_counts(parsed_lines(spark, root, ["year", "status"]))


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per delivered file and the time its last row arrived."""
    lines = observation_lines(spark, root)
    parsed = lines.select("path", "line_no", obs.status("line").alias("status"), "received_at")
    # One row per line, keeping its latest arrival, so a line counts once even if its copies
    # arrived at different times; the buffer is a timestamp, so this is a hash aggregate.
    per_line = parsed.groupBy("path", "line_no", "status").agg(F.max("received_at").alias("received_at"))
    return agg.status_counts(per_line, ["path"], [F.max("received_at").alias("last_received_at")])


def missing_percentage_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing readings per station, to spot failing sensors."""
    return agg.missing_percentage_by_station(parsed_lines(spark, root, ["station_id", "status"]))


def max_temperature_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    """Maximum valid reading and number of valid lines per station and year."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = rec.distinct_lines(rec.parse_observations(lines).select("path", "line_no", "station_id", "year", "temperature"))
    return agg.max_by_station_year(valid).select("station_id", "year", "max_temperature", "n_valid")


def station_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years per station are unchanged by replays, so no dedupe."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = lines.select(obs.station_id("line").alias("station_id"), obs.year("line").alias("year"))
    return agg.station_year_coverage(valid)


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Station minutes with two or more valid lines, which the reading table collapses."""
    lines = observation_lines(spark, root).filter(obs.status("line") == obs.VALID)
    valid = rec.distinct_lines(
        rec.parse_observations(lines).select("path", "line_no", "station_id", "observed_ms", "temperature")
    ).filter(F.col("observed_ms").isNotNull())
    return agg.duplicate_readings(valid)


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines with the first failing check as the reason."""
    return rec.distinct_lines(rec.malformed_lines(observation_lines(spark, root)))


def dedupe_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per (path, line_no) of the landing table, raw line kept, earliest arrival."""
    from obsflow.sources.tables import OBS_RAW, read_table

    raw = read_table(spark, root, OBS_RAW)
    return earliest_delivery(raw)


def earliest_delivery(lines: DataFrame) -> DataFrame:
    """One row per delivered line with its earliest arrival.

    Replays repeat the line exactly, so grouping on (path, line_no, line) keeps one row per
    line while the only aggregate buffer is a timestamp: Spark runs it as a hash aggregate,
    where keeping the line as an aggregate value would force a sort-based one.
    """
    return lines.groupBy("path", "line_no", "line").agg(F.min("received_at").alias("received_at"))


def sort_data_preprocess_rows(spark: SparkSession, root: str) -> DataFrame:
    """(temperature, line) per distinct valid line, the input of the sorts."""
    keyed = rec.key_by_temperature(observation_lines(spark, root).select("path", "line_no", "line"))
    return rec.distinct_lines(keyed).select("temperature", "line")


# Jobs with outputs -----------------------------------------------------------------------

log = logging.getLogger("obsflow")

MAXIMA_SCHEMA = [("year", "int"), ("max_temperature", "int")]


def counters_path(output: str) -> str:
    """Where a yearly-maximum run keeps its counters, next to its text output."""
    return output.rstrip("/") + ".counters"


def run_max_temperature_by_year(spark: SparkSession, root: str, output: str,
                                suspect_lines: str | None = None) -> dict[str, int]:
    """Yearly maxima of valid readings written as 'year<TAB>maximum' lines, ascending by year,
    with the record counters of the same pass stored beside them.

    One aggregate over the distinct lines yields both the maxima and the counters, so every
    line is counted once even when tasks re-run.  The per-year summary (at most one row per
    four-digit year) is checkpointed and both outputs are written from it.  With
    ``suspect_lines``, valid lines above +1000 are logged there from the same pass: only those
    rows carry their text through the shuffle.  Fails if ``output`` exists.
    """
    if path_exists(spark, output):
        raise FileExistsError(f"output already exists: {output}")
    ensure_checkpoint_dir(spark)
    parsed = rec.parse_observations(observation_lines(spark, root))
    columns = ["path", "line_no", "year", "temperature", "status"]
    if suspect_lines:
        suspect = (F.col("status") == obs.VALID) & (F.col("temperature") > obs.SUSPECT_THRESHOLD)
        columns.append(F.when(suspect, F.col("line")).alias("suspect_line"))
    distinct = rec.distinct_lines(parsed.select(*columns))
    if suspect_lines:
        distinct = distinct.persist()
    try:
        summary = agg.yearly_summary(distinct).checkpoint()
        write_tsv(agg.maxima_from_summary(summary), output, ["year", "max_temperature"],
                  single_file_by="year")
        counters = agg.counters_from_summary(summary)
        counters.coalesce(1).write.mode("errorifexists").parquet(counters_path(output))
        if suspect_lines:
            distinct.filter(F.col("suspect_line").isNotNull()).select(
                "path", "line_no", F.col("suspect_line").alias("line")
            ).write.mode("errorifexists").parquet(suspect_lines)
    finally:
        if suspect_lines:
            distinct.unpersist()
    row = counters.first()
    result = {k: int(row[k]) for k in ("total", "missing", "malformed", "over_100")}
    log.info("record counters: %s", result)
    return result


def read_run_counters(spark: SparkSession, output: str) -> DataFrame:
    """Counters of a finished yearly-maximum run; unknown or unfinished runs are rejected."""
    folder = counters_path(output)
    if not path_exists(spark, output):
        raise LookupError(f"unknown run: {output}")
    if not path_exists(spark, join_path(folder, "_SUCCESS")):
        raise RuntimeError(f"run has not finished: {output}")
    return spark.read.parquet(folder)


def max_temperature_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the yearly-maximum job into a fresh folder and reads its text output back."""
    output = join_path(new_work_dir(spark, "max-by-year"), "out")
    run_max_temperature_by_year(spark, root, output)
    return read_tsv(spark, output, MAXIMA_SCHEMA)


def missing_temperature_percentage_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the yearly-maximum job, then reports the missing share from its stored counters."""
    output = join_path(new_work_dir(spark, "max-by-year"), "out")
    run_max_temperature_by_year(spark, root, output)
    return agg.missing_percentage(read_run_counters(spark, output))


def max_temperature_raw_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Unchecked yearly maxima written as 'year<TAB>maximum' lines and read back."""
    output = join_path(new_work_dir(spark, "raw-max"), "out")
    write_tsv(max_temperature_raw_readings(spark, root), output,
              ["year", "max_temperature"], single_file_by="year")
    return read_tsv(spark, output, MAXIMA_SCHEMA)


def max_temperature_with_suspect_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima with the named over_100 counter, and every suspect line logged."""
    folder = new_work_dir(spark, "suspect")
    counters = run_max_temperature_by_year(spark, root, join_path(folder, "out"), join_path(folder, "suspect_lines"))
    log.info("over_100 = %d", counters["over_100"])
    return read_tsv(spark, join_path(folder, "out"), MAXIMA_SCHEMA)


def classify_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Statuses of all lines; the malformed ones are also written to a log table.

    Only malformed lines carry their text through a shuffle.
    """
    folder = new_work_dir(spark, "classify")
    quarantine_malformed_lines(spark, root).write.mode("errorifexists").parquet(join_path(folder, "malformed"))
    return classify_records(spark, root)


def flag_suspect_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged valid readings; the number of suspect rows is reported in the log."""
    flagged = flag_suspect(spark, root)
    log.info("suspect rows: %d", suspect_count(flagged).first()["over_100"])
    return flagged


def ingest(spark: SparkSession, root: str, table: str, quarantine: str) -> None:
    """Load distinct lines once: typed rows partitioned by year, malformed lines quarantined.

    Both outputs are pure functions of the input, so re-running into new folders gives the
    same tables.  Fails if either folder exists.
    """
    # Replays are dropped after parsing, so the typed rows leave their text behind before the shuffle.
    lines = observation_lines(spark, root).filter(obs.status("line") != obs.MALFORMED)
    fields = [c for c in TYPED_COLUMNS if c != "received_at"]
    typed = rec.parse_observations(lines, carry=["received_at"]).groupBy(*fields).agg(F.min("received_at").alias("received_at"))
    typed.select(*TYPED_COLUMNS).hint("rebalance", "year").write.partitionBy("year").mode("errorifexists").parquet(table)
    quarantine_malformed_lines(spark, root).write.mode("errorifexists").parquet(quarantine)


TYPED_COLUMNS = rec.TYPED_COLUMNS


def ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion into fresh folders and return the typed table."""
    folder = new_work_dir(spark, "ingest")
    ingest(spark, root, join_path(folder, "typed"), join_path(folder, "quarantine"))
    return spark.read.schema(rec.TYPED_SCHEMA).parquet(join_path(folder, "typed")).select(*TYPED_COLUMNS)


def quarantine_malformed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of the ingestion to a fresh folder and return it."""
    folder = join_path(new_work_dir(spark, "ingest"), "quarantine")
    quarantine_malformed_lines(spark, root).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
