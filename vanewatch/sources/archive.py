"""Raw data archive: one Parquet table per input, with landing files stored as one row per line."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.operators.dedup import deduplicate

LINES_PER_CHUNK = 1_000_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table of lines, repartitioning it if it has fewer partitions than cores.

    Lines compress so well that a few megabytes, which Spark would assign to one task, are slow to parse.
    """
    lines_df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines_df
        if lines_df.rdd.getNumPartitions() >= num_cores
        else lines_df.repartition(num_cores, "file_name", "line_no")
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table in place as a streaming source."""
    # A file stream rejects a path to a single file, but accepts a glob that matches a file or directory.
    return spark.readStream.schema(
        read_table(spark, data_dir, table_name).schema
    ).parquet(f"{data_dir}/{table_name}.parque[t]")


def file_id(file_name_col: str) -> Column:
    """Hash a file name into the ID used by :func:`restore_files`, which is valid on any file system."""
    return F.sha1(file_name_col)


def restored_file_id(path_col: str) -> Column:
    """Extract the :func:`file_id` from the path of a restored file."""
    return F.regexp_extract(path_col, r"piece=([0-9a-f]{40})-\d+/[^/]+$", 1)


def get_base_file_path(path: str) -> str:
    """Return the path prefix shared by all chunks of a restored file. Other paths are returned unchanged."""
    return re.sub(r"(/piece=[0-9a-f]{40})-\d+/[^/]+$", r"\1", path)


def restore_files(
    lines_df: DataFrame,
    output_dir: str,
    has_header: bool = False,
    partition_cols: Sequence[str] = (),
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> None:
    """Restore the original text files from archived lines into ``output_dir``.

    Large files are split into chunks, each with the header if there is one, so that no single task has to
    write the whole file. ``partition_cols`` names the columns used to partition files into subdirectories.
    """
    chunked_df = lines_df.withColumn("_piece", F.expr(f"line_no div {lines_per_chunk}"))
    if has_header:
        headers_df = deduplicate(
            chunked_df, ["file_name"], ["line_no"]
        ).withColumnRenamed("_piece", "_first_piece")
        chunk_headers_df = (
            chunked_df.select("file_name", "_piece")
            .distinct()
            .join(headers_df, "file_name")
        )
        chunked_df = chunked_df.unionByName(
            chunk_headers_df.filter("_piece != _first_piece").drop("_first_piece")
        )
    (
        chunked_df.withColumn("piece", F.concat_ws("-", file_id("file_name"), "_piece"))
        .repartition(lines_df.sparkSession.sparkContext.defaultParallelism, "piece")
        .sortWithinPartitions(*partition_cols, "piece", "line_no")
        .select(*partition_cols, "piece", "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols, "piece")
        .text(output_dir)
    )
