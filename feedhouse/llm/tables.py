"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedhouse.session import delete_path, new_run_dir
from feedhouse.sources.tables import read_table

__all__ = ["broadcast_if_small", "discard", "keep", "read_table", "with_own_numbers"]

BROADCAST_BYTES = 32 << 20

_kept: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # the folders of stored results


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back:
    its lineage ends there, and losing an executor costs no earlier stage."""
    spark: SparkSession = df.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}.parquet"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _kept[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete a large result of :func:`keep` that nothing will read again."""
    delete_path(stored.sparkSession, _kept.pop(stored))


def with_own_numbers(df: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """The rows with a number of their own that orders them by id, a NULL id first.

    That is the id itself if no row lacks one and none repeats it.  Otherwise rows with one id
    are ordered by a hash of their text, and all are stored once with their place in the order.
    """
    number = F.col(id_col).cast("bigint")
    if not df.groupBy(number.alias("id")).count().where("count > 1 or id is null").head(1):
        return df.withColumn(name, number)
    ordered = df.orderBy(number, F.xxhash64(text_col)).withColumn(name, F.monotonically_increasing_id())
    return keep(ordered, "numbered")


def _memory(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    size = F.lit(16).cast("bigint")
    if isinstance(kind, StructType):
        return sum((_memory(value[f.name], f.dataType) for f in kind), size)
    if isinstance(kind, ArrayType):
        return F.coalesce(F.aggregate(value, size, lambda n, x: n + _memory(x, kind.elementType)), size)
    if isinstance(kind, (StringType, BinaryType)):
        return size + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8).cast("bigint")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Marks a stored table for broadcasting if its rows take at most BROADCAST_BYTES in
    memory, which can be many times the size of its files; a larger one is joined by a
    shuffle."""
    small = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= BROADCAST_BYTES
    if small:
        row = _memory(F.struct("*"), df.schema)
        small = (df.agg(F.sum(row)).first()[0] or 0) <= BROADCAST_BYTES
    return F.broadcast(df) if small else df.hint("merge")
