"""Sinks for streaming queries, and how to read back what they wrote.

File sinks publish each batch exactly once through Spark's sink log. Callback
sinks (``foreachBatch``) may see a batch again after a failure, so each one
writes to a location derived from the batch id and overwrites it: replaying a
batch leaves one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType

from landfall.schemas import with_field

# Text options that keep leading and trailing spaces of values as they are.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reads an empty cell as NULL and a quoted empty one as the empty string, as they were written.
APART = {"nullValue": "\u0000"}

# JSON and CSV timestamps to the microsecond, with the zone offset.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Sink:
    """Configures a stream writer; ``read`` returns what was written."""

    def attach(self, writer: DataStreamWriter, df: DataFrame) -> DataStreamWriter:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError(f"{type(self).__name__} keeps no readable output")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


#: Marks a batch folder whose write has ended; Spark's readers skip such names.
FINISHED = "_finished"


def write_finished(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Write a folder and mark it, so that readers can tell it from a half-written one.

    The mark of an earlier attempt goes first. It doesn't depend on Spark's own
    success files, which a cluster may have turned off.
    """
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/{FINISHED}")
    fs = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(mark, False)
    write(folder)
    fs.create(mark, True).close()


#: Stands for the empty string in folder names, where Spark would store it as NULL.
EMPTY_NAME = "__EMPTY__"


def to_folder_key(schema: StructType, key: str) -> Column:
    """A key as it goes into a folder name: the empty string gets a name of its own.

    Values made of that name only get one more, so every value can be told apart.
    """
    if schema[key].dataType != StringType():
        return F.col(key)
    return F.when(F.col(key).rlike(f"^({EMPTY_NAME})*$"), F.concat(key, F.lit(EMPTY_NAME))).otherwise(F.col(key)).alias(key)


def from_folder_key(schema: StructType, key: str) -> Column:
    """The key that :func:`to_folder_key` wrote."""
    if schema[key].dataType != StringType():
        return F.col(key)
    shorter = F.substring(key, len(EMPTY_NAME) + 1, F.length(key))
    return F.when(F.col(key).rlike(f"^({EMPTY_NAME})+$"), shorter).otherwise(F.col(key)).alias(key)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]


class ConsoleSink(Sink):
    """Prints the first rows of each batch on the driver's console."""

    def __init__(self, num_rows: int = 20, truncate: bool = True):
        self.num_rows, self.truncate = num_rows, truncate

    def attach(self, writer, df):
        return writer.format("console").option("numRows", self.num_rows).option("truncate", self.truncate)


#: More rows than a console table can have.
ALL_ROWS = 2**31 - 2


@contextmanager
def captured_console(spark: SparkSession) -> Iterator[Callable[[], str]]:
    """Keep what queries started inside the block print, and print it all the same.

    Yields a function that returns the text so far.
    """
    jvm = spark.sparkContext._jvm
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    before, kept = console.out(), jvm.java.io.ByteArrayOutputStream()
    both = jvm.org.apache.commons.io.output.TeeOutputStream(before, kept)
    console.setOutDirect(jvm.java.io.PrintStream(both, True, "UTF-8"))
    try:
        yield lambda: kept.toString("UTF-8")
    finally:
        console.setOutDirect(before)


def last_printed_table(text: str) -> list[list[str]]:
    """The cells of the table printed last, row by row, without its header."""
    lines = text.splitlines()
    rules = [i for i, line in enumerate(lines) if line.startswith("+-")]
    if not rules:
        return []
    return [[cell.strip() for cell in line[1:-1].split("|")] for line in lines[rules[-2] + 1 : rules[-1]]]


class FileSink(Sink):
    """Appends each batch as files (Parquet, JSON lines or CSV), exactly once."""

    def __init__(self, path: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.path, self.fmt = path, fmt
        self.options = dict(options or {})
        if fmt == "json":
            self.options.setdefault("timestampFormat", MICROS_FORMAT)
        if fmt == "csv":
            self.options.update(KEEP_SPACES)
            self.options.setdefault("timestampFormat", MICROS_FORMAT)
        self.schema: StructType | None = None

    def attach(self, writer, df):
        self.schema = df.schema
        return writer.format(self.fmt).options(**self.options).option("path", self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        # The sink log lists only committed files, so half-written batches are unseen.
        reader = spark.read.options(**self.options)
        schema = schema or self.schema
        if schema is not None and not path_exists(spark, self.path):
            return _empty(spark, schema)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(self.fmt).load(self.path)


def json_file_sink(path: str) -> FileSink:
    """JSON lines, NULL fields omitted, timestamps to the microsecond."""
    return FileSink(path, "json")


class ForeachRowSink(Sink):
    """Hands every output row to a user writer on the executors, at least once.

    ``writer`` is a function of one row, or an object with ``open(partition_id,
    epoch_id)``, ``process(row)`` and ``close(error)``.
    """

    def __init__(self, writer):
        self.writer = writer

    def attach(self, writer, df):
        return writer.foreach(self.writer)


class BatchSink(Sink):
    """Runs a function on each micro-batch, as a bounded DataFrame, on the driver."""

    def __init__(self, fn: Callable[[DataFrame, int], None]):
        self.fn = fn

    def attach(self, writer, df):
        return writer.foreachBatch(self.fn)


def _write_once(batch: DataFrame, write: Callable[[DataFrame], None], skip_empty: bool = True) -> None:
    """Write a batch that is computed once, even though it is checked first."""
    batch = batch.persist()
    try:
        if skip_empty and batch.isEmpty():
            return
        write(batch)
    finally:
        batch.unpersist()


class EpochFolderSink(Sink):
    """Writes each batch under ``<path>/batch_id=<id>``, overwriting on replay.

    In complete mode the highest folder holds the current result (``read``); in
    append or update mode all folders together hold every emitted row
    (``read_all``). With ``latest_only`` a finished batch removes the results that this
    sink wrote before, but for the last one, which a reader may have open.
    """

    def __init__(self, path: str, fmt: str = "parquet", schema: StructType | None = None, latest_only: bool = False):
        self.path, self.fmt, self.latest_only = path, fmt, latest_only
        self.schema: StructType | None = schema
        self.written: list[str] = []

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Write one batch's rows to its folder, replacing an earlier attempt."""
        folder = f"{self.path}/batch_id={epoch_id}"
        write_finished(batch.sparkSession, folder, batch.write.mode("overwrite").format(self.fmt).save)
        if self.latest_only:
            self.written = [f for f in self.written if f != folder] + [folder]
            while len(self.written) > 2:
                path = batch.sparkSession._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
                path.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration()).delete(path, True)

    def attach(self, writer, df):
        self.schema = df.schema
        return writer.foreachBatch(self.write_batch)

    def finished_batches(self, spark: SparkSession) -> list[int]:
        """Batches whose write finished (their folder is marked)."""
        ids = [int(n.split("=", 1)[1]) for n in list_subfolders(spark, self.path) if n.startswith("batch_id=")]
        return sorted(i for i in ids if path_exists(spark, f"{self.path}/batch_id={i}/{FINISHED}"))

    def latest_batch(self, spark: SparkSession) -> int | None:
        """The highest batch whose write finished."""
        done = self.finished_batches(spark)
        return done[-1] if done else None

    def read(self, spark: SparkSession) -> DataFrame:
        latest = self.latest_batch(spark)
        if latest is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).format(self.fmt).load(f"{self.path}/batch_id={latest}")

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every finished batch's rows with their ``batch_id``."""
        schema = with_field(self.schema, "batch_id", LongType())
        done = self.finished_batches(spark)
        if not done:
            return spark.createDataFrame([], schema)
        paths = [f"{self.path}/batch_id={i}" for i in done]
        return spark.read.schema(schema).option("basePath", self.path).format(self.fmt).load(paths)

class SplitSink(Sink):
    """Splits each batch into several tables that always agree with each other.

    ``split`` turns a batch into named DataFrames, which are written below
    ``<path>/<name>``; ``folders`` names a column that gives a table one folder per
    value. A batch counts only once all its tables are written. Readers leave out
    what an unfinished batch has written, and its replay overwrites just that.
    """

    def __init__(self, path: str, split: Callable[[DataFrame], dict[str, DataFrame]], folders: dict[str, str] | None = None):
        self.path, self.split, self.folders = path, split, folders or {}
        self.schemas: dict[str, StructType] = {}

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        def write(b: DataFrame) -> None:
            for name, rows in self.split(b).items():
                columns = [self.folders[name], "batch_id"] if name in self.folders else ["batch_id"]
                if name in self.folders:
                    # A task per folder and no more files than needed; a folder with many rows is split over several.
                    rows = rows.hint("rebalance", self.folders[name])
                (rows.withColumn("batch_id", F.lit(epoch_id).cast(LongType())).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(f"{self.path}/{name}"))

        _write_once(batch, write)
        write_finished(batch.sparkSession, f"{self.path}/{FINISHED}/{epoch_id}", lambda folder: None)

    def attach(self, writer, df):
        none = _empty(df.sparkSession, df.schema)
        self.schemas = {name: rows.schema for name, rows in self.split(none).items()}
        return writer.foreachBatch(self.write_batch)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The rows of one table from all batches up to the last finished one."""
        # Without a running query the files tell the schema.
        known = name in self.schemas or not path_exists(spark, f"{self.path}/{name}")
        schema = self.schemas[name] if known else spark.read.parquet(f"{self.path}/{name}").drop("batch_id").schema
        done = [int(n) for n in list_subfolders(spark, f"{self.path}/{FINISHED}")]
        if not done or not path_exists(spark, f"{self.path}/{name}"):
            return _empty(spark, schema)
        # Batches finish in the order of their ids.
        rows = spark.read.schema(with_field(schema, "batch_id", LongType())).parquet(f"{self.path}/{name}")
        return rows.where(F.col("batch_id") <= max(done)).select(*schema.fieldNames())


class KeyedSnapshotSink(Sink):
    """Keeps the latest row per key, one folder per key value.

    Use with update mode: each batch rewrites only the folders of keys it
    changed (dynamic partition overwrite), so a replay rewrites the same folders.
    """

    def __init__(self, key: str, path: str, fmt: str = "parquet"):
        self.key, self.path, self.fmt = key, path, fmt
        self.schema: StructType | None = None

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        def write(b: DataFrame) -> None:
            (b.repartition(F.col(self.key)).withColumn(self.key, to_folder_key(b.schema, self.key)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.key).format(self.fmt).save(self.path))

        _write_once(batch, write)

    def attach(self, writer, df):
        self.schema = df.schema
        return writer.foreachBatch(self.write_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.path):
            return _empty(spark, self.schema)
        others = [f for f in self.schema.fields if f.name != self.key]
        key_field = next(f for f in self.schema.fields if f.name == self.key)
        return (spark.read.schema(StructType(others + [key_field])).format(self.fmt)
                .load(self.path).withColumn(self.key, from_folder_key(self.schema, self.key)).select(*self.schema.fieldNames()))


class EpochCsvSink(Sink):
    """Writes each batch as headerless CSV under ``<path>/<batch id>``, in ``num_files`` files.

    Used in update mode it is a change log: each folder holds the rows the batch
    changed. A replayed batch overwrites its folder.
    """

    def __init__(self, path: str, num_files: int = 1, header: bool = False):
        self.path, self.num_files, self.header = path, num_files, header
        self.schema: StructType | None = None

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        def write(b: DataFrame) -> None:
            writer = (compact_output(b, self.num_files).write.mode("overwrite").options(**KEEP_SPACES)
                      .option("header", self.header).option("timestampFormat", MICROS_FORMAT))
            write_finished(b.sparkSession, f"{self.path}/{epoch_id}", writer.csv)

        _write_once(batch, write)

    def attach(self, writer, df):
        self.schema = df.schema
        return writer.foreachBatch(self.write_batch)

    def read(self, spark: SparkSession, with_batch: str | None = None) -> DataFrame:
        """Rows of every batch whose write finished; ``with_batch`` adds the batch id."""
        done = [n for n in list_subfolders(spark, self.path)
                if n.isdigit() and path_exists(spark, f"{self.path}/{n}/{FINISHED}")]
        if not done:
            empty = self.schema if not with_batch else with_field(self.schema, with_batch, LongType())
            return _empty(spark, empty)
        df = (spark.read.schema(self.schema).options(**KEEP_SPACES, **APART).option("header", self.header)
              .option("timestampFormat", MICROS_FORMAT).csv([f"{self.path}/{n}" for n in sorted(done, key=int)]))
        if with_batch:
            folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
            df = df.withColumn(with_batch, folder.cast(LongType()))
        return df


class RoutedCsvSink(Sink):
    """Appends each batch's rows as headerless CSV under one folder per key value.

    Only rows whose key is in ``values`` are kept when a list is given; otherwise
    every value, NULL included, gets a folder. Rows land in
    ``<path>/<key>=<value>/batch_id=<id>/`` and a replayed batch overwrites only
    its own folders. Each value is written by one task, as one file, per batch;
    with ``split_hot_values`` a value whose rows exceed Spark's advisory partition
    size is split over several writers (and files) instead.
    """

    def __init__(self, key: str, cols: Sequence[str], path: str, values: Sequence[str] | None = None,
                 split_hot_values: bool = False):
        self.key, self.cols, self.path = key, list(cols), path
        self.values = list(values) if values is not None else None
        self.split_hot_values = split_hot_values
        self.schema: StructType | None = None

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        if self.values is not None:
            batch = batch.where(F.col(self.key).isin(self.values))
        rows = batch.select(*self.cols, self.key).withColumn("batch_id", F.lit(epoch_id).cast(LongType()))

        def write(b: DataFrame) -> None:
            b = b.hint("rebalance", self.key) if self.split_hot_values else b.repartition(F.col(self.key))
            (b.withColumn(self.key, to_folder_key(b.schema, self.key)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").options(**KEEP_SPACES)
             .option("timestampFormat", MICROS_FORMAT)
             .partitionBy(self.key, "batch_id").csv(self.path))

        # A partitioned write of no rows writes no files, so no emptiness check
        # (and no second pass over the batch) is needed.
        write(rows)

    def attach(self, writer, df):
        self.schema = df.select(*self.cols, self.key).schema
        return writer.foreachBatch(self.write_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = with_field(self.schema, "batch_id", LongType())
        if not path_exists(spark, self.path):
            return _empty(spark, schema)
        return (spark.read.schema(schema).options(**KEEP_SPACES, **APART).option("timestampFormat", MICROS_FORMAT)
                .csv(self.path).withColumn(self.key, from_folder_key(self.schema, self.key)))


def compact_output(df: DataFrame, num_files: int = 1) -> DataFrame:
    """Spread rows evenly over ``num_files`` tasks, so a write makes that many files."""
    return df.repartition(num_files)


def console_sink(num_rows: int = 20, truncate: bool = True) -> ConsoleSink:
    """Preview each batch on the console: ``num_rows`` rows, optionally untruncated."""
    return ConsoleSink(num_rows, truncate)


def foreach_row_sink(writer) -> ForeachRowSink:
    """Hand every output row to ``writer`` on the executors, at least once."""
    return ForeachRowSink(writer)


def keyed_snapshot_sink(key: str, path: str) -> KeyedSnapshotSink:
    """Latest row per key, one folder per key; use with update mode."""
    return KeyedSnapshotSink(key, path)


def epoch_csv_sink(path: str, num_files: int = 1) -> EpochCsvSink:
    """Each batch's rows as headerless CSV under ``<path>/<batch id>``."""
    return EpochCsvSink(path, num_files)


def routed_csv_sink(key: str, cols: Sequence[str], path: str, values: Sequence[str] | None = None) -> RoutedCsvSink:
    """Each batch's rows appended under one folder per key value."""
    return RoutedCsvSink(key, cols, path, values)
