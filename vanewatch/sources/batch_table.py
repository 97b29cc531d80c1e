"""An append-only Parquet table with exactly-once writes from a ``foreachBatch`` stream."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NullType, StringType, StructType

from vanewatch.session import by_default, get_listing_settings
from vanewatch.sources.storage import Folder, materialize

BATCH_NO = "batch_no"
UNSAFE_PARTITION_KEY = "_odd_key"
DATA_FILE = "_data_file"

_BATCH_METADATA_FILE = "_batch.json"
_COMPACTED = "compacted"
_BUNDLED = "bundled"
_BUNDLE = "_bundle"


class BatchTable:
    """A table with one directory per micro-batch, optionally partitioned by a string key within each batch.

    A batch is written to a hidden staging directory with its schema and writer metadata, then committed by a
    rename. Commits are atomic for readers, and a batch that is replayed after a crash is skipped.
    Later batches may add columns, which read as null for older rows. Void columns are not written, so a
    later batch may assign them a type.

    Batches that are committed together form a *bundle*. They share a directory, and therefore one file per key.
    """

    def __init__(self, spark: SparkSession, path: str, **options: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.options = options

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(set(self._single_batches()).union(*self._spans().values()))

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return self.folder.has(_get_batch_folder(batch_no, self._spans()))

    def uncommitted(self, batches: range) -> range:
        """Return the subrange of ``batches`` that starts at the first uncommitted batch."""
        return range(
            next(
                (batch_no for batch_no in batches if not self.has(batch_no)),
                batches.stop,
            ),
            batches.stop,
        )

    def notes(self, batch_no: int) -> dict[str, Any]:
        """Return the metadata of a batch, or of the last batch in its directory; empty if ``batch_no`` is negative."""
        return (
            self.folder.read_json(
                f"{_get_batch_folder(batch_no, self._spans())}/{_BATCH_METADATA_FILE}"
            )
            if batch_no >= 0
            else {}
        )

    def append(
        self,
        batches: int | range,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        partition_key: str | None = None,
        defer_partitioning: bool = False,
    ) -> None:
        """Commit ``df`` as one batch, or as a range of batches by ``batch_no``, skipping those already committed.

        With ``defer_partitioning``, all keys share a few files until :meth:`compact` partitions them.
        """
        pending_batches = self.uncommitted(
            batches if isinstance(batches, range) else range(batches, batches + 1)
        )
        if not pending_batches:
            return
        if isinstance(batches, range) and pending_batches != batches:
            df = df.filter(F.col(BATCH_NO) >= pending_batches.start)
        layout = {
            "schema": df.drop(BATCH_NO).schema.jsonValue(),
            "partition_key": partition_key,
        }
        output_df = df.drop(
            *[field.name for field in df.schema if field.dataType == NullType()]
        )
        if len(pending_batches) == 1:
            output_df = output_df.drop(BATCH_NO)
            batch_dir = f"{BATCH_NO}={pending_batches[0]}"
        else:
            self.folder.create(_BUNDLED)
            batch_dir = (
                f"{_BUNDLED}/{_BUNDLE}={pending_batches[0]}-{pending_batches[-1]}"
            )
        if partition_key and defer_partitioning:
            output_df = output_df.withColumns(
                {
                    UNSAFE_PARTITION_KEY: F.col(partition_key),
                    partition_key: F.lit(None).cast("string"),
                }
            )
        elif partition_key:
            # Rebalancing writes one file for a small key and splits a skewed key across several tasks.
            output_df = _separate_unsafe_partition_keys(output_df, partition_key).hint(
                "rebalance", partition_key
            )
        self._commit(output_df, {**(metadata or {}), **layout}, batch_dir)

    def read(
        self, batches: Sequence[int] | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default), with ``batch_no`` and, if ``with_files`` is set, ``_data_file``.

        Only the directories of the requested batches are listed.
        """
        batch_numbers = batches or self.batch_numbers()
        if not batch_numbers:
            raise FileNotFoundError(f"{self.path} has no batches yet")
        latest_metadata = self.notes(max(batch_numbers))
        schema = StructType.fromJson(latest_metadata["schema"])
        partition_key = latest_metadata["partition_key"]
        df = self._scan(batch_numbers, schema, partition_key)
        if partition_key:
            # Use a union rather than a coalesce, so that filters on the key still get partition pruning.
            unsafe_keys_df = df.filter(F.col(partition_key).isNull()).withColumn(
                partition_key, F.col(UNSAFE_PARTITION_KEY)
            )
            df = (
                df.filter(F.col(partition_key).isNotNull())
                .union(unsafe_keys_df)
                .drop(UNSAFE_PARTITION_KEY)
            )
        df = df.withColumns(
            {
                field.name: F.lit(None)
                for field in schema
                if field.dataType == NullType()
            }
        )
        return df if with_files else df.drop(DATA_FILE)

    def read_stream(self, schema: StructType) -> DataFrame:
        """Stream the columns in ``schema`` from all existing and future batches.

        Only for tables that are neither partitioned nor compacted, because the stream tracks every file.
        """
        self.folder.create()
        return (
            self.spark.readStream.schema(_get_stored_schema(schema, None))
            .parquet(self.path)
            .select(*schema.names)
        )

    def compact(self, rows_per_file: int = 2_000_000) -> None:
        """Merge the batches since the last compaction into one file per key, or a few for a key with many rows.

        The merged files are committed by a single rename, so an interrupted or repeated call neither loses nor
        duplicates rows. Replaced directories move to ``<table>_retired`` and are not deleted automatically.
        """
        compacted_batches = set().union(*self._spans_in(_COMPACTED).values())
        pending_batches = [
            batch_no
            for batch_no in self.batch_numbers()
            if batch_no not in compacted_batches
        ]
        if pending_batches:
            metadata = self.notes(pending_batches[-1])
            partition_key = metadata["partition_key"]
            df = self._scan(
                pending_batches, StructType.fromJson(metadata["schema"]), partition_key
            )
            if partition_key:
                df = _separate_unsafe_partition_keys(
                    df.withColumn(
                        partition_key, F.coalesce(partition_key, UNSAFE_PARTITION_KEY)
                    ),
                    partition_key,
                )
            self.folder.create(_COMPACTED)
            compacted_df = _repartition_by_output_file(
                df, [partition_key] if partition_key else [], rows_per_file
            )
            self._commit(
                compacted_df,
                metadata,
                f"{_COMPACTED}/{pending_batches[0]}-{pending_batches[-1]}",
            )
            compacted_batches.update(pending_batches)
        retired_folder = Folder(self.spark, f"{self.path}_retired")
        single_batches_by_dir = {
            f"{BATCH_NO}={batch_no}": [batch_no] for batch_no in self._single_batches()
        }
        for batch_dir, batches in (
            single_batches_by_dir | self._spans_in(_BUNDLED)
        ).items():
            if compacted_batches.issuperset(batches):
                retired_folder.create()
                self.folder.move(
                    batch_dir, f"{retired_folder.path}/{batch_dir.rpartition('/')[2]}"
                )

    def _single_batches(self) -> list[int]:
        return sorted(
            int(name.split("=")[1]) for name in self.folder.names(f"{BATCH_NO}=")
        )

    def _spans(self) -> dict[str, range]:
        """Map multi-batch directories to batch ranges. Compacted ones come first, since they supersede bundles."""
        return self._spans_in(_COMPACTED) | self._spans_in(_BUNDLED)

    def _spans_in(self, parent_dir: str) -> dict[str, range]:
        bounds = {
            name: name.removeprefix(f"{_BUNDLE}=").split("-")
            for name in self.folder.names(inside=parent_dir)
        }
        return {
            f"{parent_dir}/{name}": range(int(first), int(last) + 1)
            for name, (first, last) in bounds.items()
        }

    def _commit(
        self, df: DataFrame, metadata: Mapping[str, Any], batch_dir: str
    ) -> None:
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        partition_key = metadata["partition_key"]
        (df.write.partitionBy(partition_key) if partition_key else df.write).options(
            **self.options
        ).parquet(f"{self.path}/{staging_dir}")
        self.folder.write_json(f"{staging_dir}/{_BATCH_METADATA_FILE}", metadata)
        self.folder.move(staging_dir, f"{self.path}/{batch_dir}")

    def _scan(
        self,
        batch_numbers: Sequence[int],
        schema: StructType,
        partition_key: str | None,
    ) -> DataFrame:
        """Read the given batches with their on-disk schema."""

        def read_dirs(base_dir: str, *dir_names: str) -> DataFrame:
            reader = self.spark.read.schema(
                _get_stored_schema(schema, partition_key)
            ).option("basePath", f"{self.path}/{base_dir}")
            with by_default(self.spark, get_listing_settings(self.spark)):
                df = reader.parquet(*[f"{self.path}/{name}" for name in dir_names])
            return df.withColumn(DATA_FILE, F.col("_metadata.file_path"))

        batch_ranges = self._spans()
        batches_by_dir = defaultdict(list)
        for batch_no in sorted(set(batch_numbers)):
            batches_by_dir[_get_batch_folder(batch_no, batch_ranges)].append(batch_no)
        single_batch_dirs = [
            name for name in batches_by_dir if name.startswith(BATCH_NO)
        ]
        bundle_dirs = [name for name in batches_by_dir if name.startswith(_BUNDLED)]
        dfs = [read_dirs("", *single_batch_dirs)] if single_batch_dirs else []
        dfs += [read_dirs(_BUNDLED, *bundle_dirs).drop(_BUNDLE)] if bundle_dirs else []
        dfs += [
            read_dirs(name, name)
            for name in batches_by_dir
            if name.startswith(_COMPACTED)
        ]
        df = reduce(DataFrame.unionByName, dfs)
        needs_batch_filter = any(
            len(batches_by_dir[name]) < len(batch_range)
            for name, batch_range in batch_ranges.items()
            if name in batches_by_dir
        )
        return (
            df.filter(F.col(BATCH_NO).isin(list(batch_numbers)))
            if needs_batch_filter
            else df
        )


def _get_batch_folder(batch_no: int, batch_ranges: Mapping[str, range]) -> str:
    return next(
        (name for name, batch_range in batch_ranges.items() if batch_no in batch_range),
        f"{BATCH_NO}={batch_no}",
    )


def _separate_unsafe_partition_keys(df: DataFrame, partition_key: str) -> DataFrame:
    """Move partition values that are unsafe as directory names into a regular data column."""
    key_col = F.col(partition_key)
    is_safe = _is_safe_partition_value(key_col)
    return df.withColumns(
        {
            UNSAFE_PARTITION_KEY: F.when(~is_safe, key_col),
            partition_key: F.when(is_safe, key_col),
        }
    )


def _is_safe_partition_value(key_col: Column) -> Column:
    """Check whether a value can be used in a partition directory name.

    Spark escapes special characters, but reads the empty string and Hive's default partition name as null.
    Directory names cannot contain NUL or exceed 255 bytes.
    """
    escaped_bytes = F.octet_length(key_col) + 2 * F.regexp_count(
        key_col, F.lit(r"[\p{Punct}\p{Cntrl}&&[^._-]]")
    )
    return (
        ~key_col.isin("", "__HIVE_DEFAULT_PARTITION__")
        & ~key_col.rlike(r"\x00|\._COPYING_\z")
        & (escaped_bytes <= 200)
    )


def _repartition_by_output_file(
    df: DataFrame, keys: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition each key into buckets of about ``rows_per_file`` rows, never splitting a key's input file."""
    keyed_df = df.withColumn("_key", F.concat_ws("/", *keys))
    file_counts_df = keyed_df.groupBy("_key").agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    joined_df = keyed_df.join(materialize(file_counts_df), "_key")
    return joined_df.repartition("_key", F.pmod(F.xxhash64(DATA_FILE), "_files")).drop(
        "_key", "_files", DATA_FILE
    )


def _get_stored_schema(schema: StructType, partition_key: str | None) -> StructType:
    """Return the on-disk schema: data columns followed by partition columns."""
    stored_schema = StructType(
        [
            field
            for field in schema
            if field.name != partition_key and field.dataType != NullType()
        ]
    )
    if not partition_key:
        return stored_schema.add(BATCH_NO, LongType())
    return (
        stored_schema.add(UNSAFE_PARTITION_KEY, StringType())
        .add(BATCH_NO, LongType())
        .add(partition_key, StringType())
    )
