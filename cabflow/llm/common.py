"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import session_conf, work_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Deletes the shuffle files of a job as soon as it ends. Otherwise they stay until the driver collects its garbage.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Rows go to Python in batches of so many bytes at most, as ten thousand long texts at once would take much memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, so that later jobs neither repeat the work nor
    depend on an executor that may be lost. The shuffle files behind the table are deleted.
    """
    return _written(df, work_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    with session_conf(df.sparkSession, FREE_SHUFFLES | SMALL_BATCHES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``saved``, for a table that only the jobs of a block read: its files are deleted at the end of the block."""
    spark = df.sparkSession
    path = work_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def join_frequent(rows: DataFrame, found: DataFrame, keys: list[str], total: int, often: str = "n") -> DataFrame:
    """Join rows to what was found for their keys, also where one key holds a large part of all rows.

    Column ``often`` of ``found``, which isn't returned, counts the rows of each key, and ``total`` all rows or more. At most a thousand keys hold
    over a thousandth of the rows. These are broadcast, so their rows needn't meet in one task; the others are joined by shuffling.
    """
    frequent = F.col(often) > total / 1000
    heavy, light = F.broadcast(found.where(frequent).drop(often)), found.where(~frequent).drop(often)
    rest = rows.join(F.broadcast(found.where(frequent).select(*keys).distinct()), keys, "left_anti")
    return rows.join(heavy, keys).unionByName(rest.join(light, keys))


def in_training_part(doc_id: Column) -> Column:
    """True for the four fifths of documents that models may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0
