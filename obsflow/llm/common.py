"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.session import new_work_dir

# A word is a run of characters other than the ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread files that every executor can see, so a lost
    executor costs a reread and never another run of the steps before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(df: DataFrame) -> None:
    """Delete the folder of a DataFrame that :func:`stored` returned, once nothing reads it any more."""
    files = df.inputFiles()
    if files:
        jvm = df.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def running_start(df: DataFrame, key: str, order: str, amount: str, rows_per_bucket: int = 8192) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows of the same ``key`` that come before
    in ``order``, a column of well-spread longs such as a hash; ties go by ``row_id``.

    Rows are first summed in buckets of neighbouring ``order`` values, the bucket sums are
    accumulated, and only then are rows ordered inside their own bucket.  A key that holds a
    third of all rows is thereby spread over as many tasks as it has buckets.
    """
    buckets = max(1, df.count() // rows_per_bucket)
    width = 2**64 // buckets + 1
    # order / width differs by at most one from the exact quotient and never decreases.
    df = df.withColumn("bucket", F.floor(F.col(order) / F.lit(float(width))))
    sums = df.groupBy(key, "bucket").agg(F.sum(amount).alias("bucket_amount"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "bucket", F.coalesce(F.sum("bucket_amount").over(before), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy(key, "bucket").orderBy(order, "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [key, "bucket"])
        .withColumn("start", F.col("bucket_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("bucket", "bucket_start")
    )


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


# Identifies rows alike in id and text; unlike doc_id it also works where values are null.
ROW_KEY = ("row_key", "row_check")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the two hash columns of ``ROW_KEY``."""
    return docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "row_check": F.hash("text", "doc_id")})


def whole_rows(docs: DataFrame) -> DataFrame:
    """The row key and all columns of ``docs`` as the struct ``row``, so that columns added later
    cannot clash with them."""
    return with_row_key(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))).select(*ROW_KEY, "row")


def pick_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``wanted``, one of each key, with unchanged columns."""
    found = whole_rows(docs).join(wanted.select(*ROW_KEY).distinct(), list(ROW_KEY), "left_semi")
    return found.groupBy(*ROW_KEY).agg(F.first("row").alias("row")).select("row.*")
