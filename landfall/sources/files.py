"""File sources.

A drop folder receives CSV files with one header line each. Readers always take
a declared schema and bind columns by position, as the files' own headers are not
trusted. An unquoted empty cell reads as NULL; a quoted empty cell (``""``) stays
an empty string unless ``keep_empty_strings`` is off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.joins import broadcast_if_small, join_checked

# Marker no real cell holds: an unquoted empty cell maps to it and then to NULL,
# which keeps a quoted empty cell apart as an empty string.
_NULL_MARKER = "\u0000"

# Characters that the parser reads at a time. It takes such a buffer twice for each file, so Spark's
# default of a million makes small files slow. Longer lines are read all the same.
PARSER_BUFFER = 1 << 16


def csv_options(keep_empty_strings: bool = True, header: bool = True) -> dict[str, str]:
    """Reader options shared by stream and static CSV scans."""
    opts = {
        "header": str(header).lower(),
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "true",
        "inputBufferSize": str(PARSER_BUFFER),
    }
    if keep_empty_strings:
        opts["nullValue"] = _NULL_MARKER
    return opts


def _require(schema: StructType | None) -> StructType:
    if not isinstance(schema, StructType) or not schema.fields:
        raise ValueError("a declared schema is required to read CSV files")
    return schema


def csv_stream_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files: int | None = None,
    max_bytes: int | None = None,
    file_column: str | None = None,
    keep_empty_strings: bool = True,
    glob: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a drop folder of headed CSV files, reading each landed file once.

    Files are taken oldest first; ``max_files`` admits at most that many per
    micro-batch, or as many as have ``max_bytes`` together.
    ``file_column`` adds the name of the file each row came from.
    """
    reader = spark.readStream.schema(_require(schema)).options(**csv_options(keep_empty_strings))
    if max_files is not None:
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    elif max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if options:
        reader = reader.options(**options)
    df = reader.csv(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def rate_limited_scan(spark: SparkSession, path: str, schema: StructType, max_files: int, **kwargs) -> DataFrame:
    """Stream a drop folder admitting at most ``max_files`` files per batch, oldest first."""
    return csv_stream_scan(spark, path, schema, max_files=max_files, **kwargs)


def csv_static_scan(
    spark: SparkSession,
    glob: str,
    schema: StructType,
    *,
    file_column: str | None = None,
    keep_empty_strings: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every CSV file matching ``glob`` once, as one bounded table."""
    reader = spark.read.schema(_require(schema)).options(**csv_options(keep_empty_strings))
    if options:
        reader = reader.options(**options)
    df = reader.csv(glob)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def table_scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<table>.parquet`` as a bounded table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def table_stream_scan(
    spark: SparkSession, folder: str, table: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet table ``<folder>/<table>.parquet``.

    A table written by Spark is a folder of part files, which is watched as it
    is. A table kept as a single file is watched through its parent folder with
    a filter on the file name, since a file stream watches folders.
    """
    name = f"{table}.parquet"
    path = f"{folder.rstrip('/')}/{name}"
    schema = table_scan(spark, folder, table).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


_HEADER_SCHEMA = StructType([StructField("path", StringType()), StructField("header", StringType())])


def _arrow_uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _read_heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for batch in batches:
        heads = []
        for path in batch["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(_arrow_uri(path))
            with filesystem.open_input_stream(inner) as stream:
                chunk = b""
                while b"\n" not in chunk:
                    block = stream.read(65536)
                    if not block:
                        break
                    chunk += block
            line = chunk.split(b"\n", 1)[0].decode("utf-8", errors="replace")
            heads.append(line.rstrip("\r").lstrip("﻿"))
        yield pd.DataFrame({"path": batch["path"], "header": heads})


def file_headers(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The first line of every file under ``path``, read on the executors.

    Listing goes through the binary-file source without its content column, so
    only the head of each file is read.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(path).select("path")
    return listing.mapInPandas(_read_heads, _HEADER_SCHEMA).withColumn(
        "file_name", F.element_at(F.split("path", "/"), -1)
    )


def header_checked_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    check: bool = True,
    glob: str | None = None,
    keep_empty_strings: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of headed CSV files, refusing files whose header differs.

    Returns the rows of the accepted files, bound by the declared schema, and
    the refused files with the header each one carries. With ``check`` off every
    file is read and none is refused.
    """
    rows = csv_static_scan(
        spark, f"{path.rstrip('/')}/{glob or '*'}", schema,
        file_column="_file", keep_empty_strings=keep_empty_strings,
    )
    heads = file_headers(spark, path, glob)
    expected = ",".join(schema.fieldNames())
    refused = heads.where(F.replace("header", F.lit('"'), F.lit("")) != F.lit(expected)).select("file_name", "path", "header")
    if not check:
        return rows.drop("_file"), refused.where(F.lit(False))
    # Spark's estimate follows the size of the files listed, not of the list, so only the count decides.
    names = broadcast_if_small(refused.select(F.col("file_name").alias("_file")), max_bytes=sys.maxsize)
    accepted = rows.join(names, "_file", "left_anti")
    return accepted.drop("_file"), refused


def raw_stream_scan(
    spark: SparkSession, path: str, width: int, *, max_files: int | None = None, file_column: str = "_file",
) -> DataFrame:
    """Stream a drop folder as ``width`` text cells per line, header lines included.

    Columns are ``_c0`` .. ``_c{width-1}``; ``file_column`` names each line's file and
    ``_block`` is where the part of the file starts that a line was read from.
    """
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    lines = csv_stream_scan(spark, path, schema, max_files=max_files, file_column=file_column, options={"header": "false"})
    return lines.withColumn("_block", F.col("_metadata.file_block_start"))


def split_by_header(batch: DataFrame, schema: StructType, file_column: str = "_file") -> tuple[DataFrame, DataFrame]:
    """Split a batch of :func:`raw_stream_scan` into typed rows of accepted files and refused files.

    A file is accepted when its first line equals the declared column names,
    with no further cell where ``batch`` has one more column than is declared;
    its other lines are cast by position to the declared types (a cell that does
    not parse becomes NULL). Refused files are returned with their names.
    """
    names = schema.fieldNames()
    cells = [f"_c{i}" for i in range(len(names))]
    is_header = F.lit(True)
    for cell, name in zip(cells, names):
        is_header = is_header & F.col(cell).eqNullSafe(F.lit(name))
    if f"_c{len(names)}" in batch.columns:
        is_header = is_header & F.col(f"_c{len(names)}").isNull()
    # Lines keep their order within a task, and the first one stands in the block at 0.
    numbered = batch.withColumn("_line", F.monotonically_increasing_id()).withColumn("_is_header", is_header)
    heads = numbered.where("_block = 0").groupBy(file_column).agg(F.min(F.struct("_line", "_is_header")).alias("_first"))
    accepted_files = heads.where("_first._is_header").select(file_column, F.col("_first._line").alias("_head"))
    refused = heads.where("not _first._is_header").select(F.col(file_column).alias("file_name"))
    lines = join_checked(numbered, accepted_files, file_column).where("_line <> _head")
    typed = lines.select(*[F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(cells, schema.fields)],
                         F.col(file_column))
    return typed, refused
