"""A data lake of named tables under one root directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from vanewatch.functions.sql import to_ddl, literal, quoted
from vanewatch.session import SCAN_SETTINGS, by_default
from vanewatch.sources.batch_table import BatchTable
from vanewatch.sources.storage import Folder, new_temp_path

_CLAIMS = "_replaceable"
_SPARE = "_spare"


class Lake:
    """Parquet tables under one root, each in a directory named after the table.

    Published tables and views are registered in Spark's catalog under ``database``, a name derived from the root.
    The publishing session can also query them by their unqualified names.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = f"lake_{sha256(self.folder.uri().encode()).hexdigest()[:12]}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the cluster's shared directory."""
        return cls(spark, new_temp_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Validate the table name and return its storage path."""
        if not re.fullmatch(r"[A-Za-z][\w-]*", name):
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.folder.path}/{name}"

    def batch_table(self, name: str, **options: str) -> BatchTable:
        """Return the named append-only table, configured with Parquet write ``options``."""
        return BatchTable(self.spark, self.path(name), **options)

    def claim(self, name: str) -> str:
        """Return the path of a table that may be overwritten, reserving it with a marker file on the first call.

        An existing directory without a marker, such as a streamed table or external data, raises
        ``FileExistsError``, so that only this library's own earlier output is ever overwritten.
        """
        path = self.path(name)
        marker_file = f"{_CLAIMS}/{name}.json"
        if not self.folder.has(marker_file):
            if self.folder.has(name):
                raise FileExistsError(
                    f"{path} exists and is not a table that may be replaced"
                )
            self.folder.write_json(marker_file, {})
        return path

    def replace(
        self,
        name: str,
        df: DataFrame,
        validator: Callable[[DataFrame], None] | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with ``df`` using Parquet write ``options``, and return the stored data.

        With a ``validator``, the data is written to a staging directory, which is swapped with the table directory
        only if validating the written data does not raise. The staging directory then holds the previous version.
        """
        path = self.claim(name)
        staging_dir = f"{_SPARE}/{name}"
        write_path = f"{self.folder.path}/{staging_dir}" if validator else path
        with by_default(df.sparkSession, SCAN_SETTINGS):
            df.write.mode("overwrite").options(**options).parquet(write_path)
        if validator:
            validator(self.spark.read.schema(df.schema).parquet(write_path))
            swap_dir = f"{staging_dir}.{uuid.uuid4().hex}"
            self.folder.move(staging_dir, f"{self.folder.path}/{swap_dir}")
            if self.folder.has(name):
                self.folder.move(name, write_path)
            self.folder.move(swap_dir, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish_table(self, name: str, fields: Mapping[str, str] | None = None) -> None:
        """Register a stored table in the catalog as an external table with the given columns (all by default)."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {literal(self.folder.uri('_catalog'))}"
        )
        columns_ddl = f"({to_ddl(fields)})" if fields else ""
        location = literal(self.folder.uri(name))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._entry(name)} {columns_ddl} USING parquet LOCATION {location}"
        )
        self.spark.catalog.refreshTable(self._entry(name))
        self._give_short_name(name)

    def publish_view(
        self, name: str, source_table: str, columns: Sequence[str]
    ) -> None:
        """Register a catalog view over selected columns of a published table, without copying data."""
        query = (
            f"SELECT {', '.join(map(quoted, columns))} FROM {self._entry(source_table)}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._entry(name)} AS {query}")
        self._give_short_name(name)

    def is_published(self, name: str) -> bool:
        """Return whether the table or view is registered in the lake's catalog database."""
        return self.spark.catalog.tableExists(self._entry(name))

    def read(self, name: str) -> DataFrame:
        """Read a stored table or published view from the lake."""
        if not self.folder.has(name) and self.is_published(name):
            return self.spark.table(self._entry(name))
        batch_table = self.batch_table(name)
        return (
            batch_table.read()
            if batch_table.has(0)
            else self.spark.read.parquet(self.path(name))
        )

    def _entry(self, name: str) -> str:
        return f"{self.database}.{quoted(name)}"

    def _give_short_name(self, name: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS SELECT * FROM {self._entry(name)}"
        )
