"""Tables that streams fill micro-batch by micro-batch, and merging their small files.

Every micro-batch writes a folder ``micro_batch=N`` of its own. Merging
writes the rows of many finished batches again, as few large files, into
``_merged/FIRST-LAST``. Once that folder is complete, readers take it in place of
the batches it covers; until then they ignore it. So a stopped merge changes
nothing, and a stream can run before, during and after one, since no folder
it knows is touched. What a merge replaced stays on storage, hidden from
``read_batches``; ``replaced_folders`` lists it for the storage's own clean-up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.session import path_exists

# Folder key of micro-batch outputs (a leading underscore would hide the folders).
BATCH = "micro_batch"
MERGED = "_merged"


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete folders directly under ``folder``, by listing alone."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    statuses = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return [s.getPath().getParent().getName() for s in statuses or []]


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete micro-batches of a table, ascending."""
    return sorted(int(name.split("=")[1]) for name in _finished(spark, folder) if name.startswith(f"{BATCH}="))


def merged_ranges(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """First and last batch of each merged folder in use, ascending; a wider one replaces those it covers."""
    ranges = sorted((tuple(map(int, name.split("-"))) for name in _finished(spark, f"{folder}/{MERGED}")),
                    key=lambda r: (-r[1], r[0]))
    used: list[tuple[int, int]] = []
    for first, last in ranges:
        if not used or last < used[-1][0]:
            used.append((first, last))
    return used[::-1]


def loose_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete micro-batches that no merge holds yet."""
    ranges = merged_ranges(spark, folder)
    return [n for n in finished_batches(spark, folder) if not ranges or n > ranges[-1][1]]


def replaced_folders(spark: SparkSession, folder: str) -> list[str]:
    """Complete folders of a table that its readers no longer need."""
    used, loose = merged_ranges(spark, folder), loose_batches(spark, folder)
    batches = [f"{folder}/{BATCH}={n}" for n in finished_batches(spark, folder) if n not in loose]
    return batches + [f"{folder}/{MERGED}/{name}" for name in sorted(_finished(spark, f"{folder}/{MERGED}"))
                      if tuple(map(int, name.split("-"))) not in used]


def write_batch(df: DataFrame, folder: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own folder; a finished folder is never written twice."""
    target = f"{folder}/{BATCH}={batch_id}"
    if not path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(*partitions).parquet(target)


def _read(spark: SparkSession, folder: str, schema: T.StructType, ranges: Sequence[tuple[int, int]],
          loose: Sequence[int]) -> DataFrame:
    numbered = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    parts = [spark.read.schema(schema).parquet(f"{folder}/{MERGED}/{first}-{last}").withColumn(BATCH, F.lit(last).cast("long"))
             for first, last in ranges]
    if loose or not parts:
        batches = spark.read.schema(numbered).option("basePath", folder)
        parts.append(batches.parquet(*[f"{folder}/{BATCH}={n}" for n in loose]) if loose else spark.createDataFrame([], numbered))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*numbered.fieldNames())


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table's rows as they are now, each batch exactly once; ``micro_batch`` is the last batch of a row's folder."""
    return _read(spark, folder, schema, merged_ranges(spark, folder), loose_batches(spark, folder))


def merge_batches(spark: SparkSession, folder: str, schema: T.StructType, partitions: Sequence[str] = (),
                  reduce: Callable[[DataFrame], DataFrame] | None = None, target_bytes: int = 128 << 20) -> None:
    """Merge the small files of a table's finished batches into files of about ``target_bytes``.

    ``reduce`` drops rows that later batches replaced; it must give the same
    rows for a merged table as for its batches. An earlier merge is rewritten
    only if it still holds a small file. Afterwards at most one file a
    partition is smaller than a quarter of ``target_bytes``.
    """
    ranges, loose = merged_ranges(spark, folder), loose_batches(spark, folder)
    again: list[tuple[int, int]] = []
    while ranges and loose and _smallest_file(spark, f"{folder}/{MERGED}/{ranges[-1][0]}-{ranges[-1][1]}") < target_bytes / 4:
        again.insert(0, ranges.pop())
    if not loose:
        return
    rows = _read(spark, folder, schema, again, loose)
    paths = [f"{folder}/{MERGED}/{first}-{last}" for first, last in again] + [f"{folder}/{BATCH}={n}" for n in loose]
    row_bytes = sum(_file_sizes(spark, *paths)) / max(rows.count(), 1)
    kept = (reduce(rows) if reduce else rows).drop(BATCH)
    files = F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * row_bytes / target_bytes)).cast("int")
    first, target = (again[0][0] if again else loose[0]), f"{folder}/{MERGED}"
    if partitions:
        # a large partition is dealt out to as many tasks as it gets files; there is one small row a partition to
        # join, so the table's own rows aren't gathered by partition for it
        shares = F.broadcast(kept.groupBy(*partitions).agg(files.alias("_files")))
        dealt = kept.join(shares, list(partitions)).withColumn("_file", F.pmod(F.monotonically_increasing_id(), "_files"))
        kept = dealt.repartition(*partitions, "_file").drop("_files", "_file")
    else:
        kept = kept.repartition(kept.agg(files).first()[0])
    kept.write.mode("overwrite").partitionBy(*partitions).parquet(f"{target}/{first}-{loose[-1]}")


def _file_sizes(spark: SparkSession, *paths: str) -> list[int]:
    """Bytes of every data file under the given folders."""
    jvm, sizes = spark.sparkContext._jvm, []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            status = files.next()
            if status.getPath().getName().endswith(".parquet"):
                sizes.append(status.getLen())
    return sizes


def data_files(spark: SparkSession, folder: str) -> int:
    """How many data files make up the table now."""
    ranges, loose = merged_ranges(spark, folder), loose_batches(spark, folder)
    return len(_file_sizes(spark, *[f"{folder}/{MERGED}/{first}-{last}" for first, last in ranges],
                           *[f"{folder}/{BATCH}={n}" for n in loose]))


def _smallest_file(spark: SparkSession, path: str) -> int:
    return min(_file_sizes(spark, path), default=0)
