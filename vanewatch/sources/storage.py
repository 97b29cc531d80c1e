"""Helpers for working directories and table metadata files on the cluster's shared file system."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vanewatch.session import is_local

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach, from ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder, which is removed when Python exits.
    On a cluster the setting is required. Afterwards ``DataFrame.checkpoint`` can be used.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        shared_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="vanewatch-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet with the given ``options`` and read it back.

    The result survives executor loss, and the planner knows its actual size, so it is broadcast
    in a join only if it is small. The output directory is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "step")
    df.write.options(**options).parquet(path)
    # Safe to delete: the write fails on an existing path, so this call must have created the directory.
    output_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    output_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).deleteOnExit(output_path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, without using Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


class Folder:
    """A directory on any file system accessible to Spark. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of this directory or of the entry ``name``."""
        return self._files.makeQualified(self._at(name)).toString()

    def create(self, name: str = "") -> None:
        """Create this directory, or the subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._at(name))

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a hidden temporary subdirectory that is removed when the context exits."""
        name = f"_scratch-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def has(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._files.exists(self._at(name))

    def names(self, prefix: str = "", inside: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix`` in this directory or the subdirectory ``inside``."""
        if not self.has(inside):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(inside))
        )
        return sorted(name for name in entries if name.startswith(prefix))

    def move(self, name: str, target: str) -> None:
        """Rename an entry to the path ``target``, which must not exist."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._at(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any, overwrite: bool = False) -> None:
        """Write a small JSON file. Raise ``FileExistsError`` if it exists and ``overwrite`` is false."""
        try:
            stream = self._files.create(self._at(name), overwrite)
        except Py4JJavaError as error:
            if not overwrite and self.has(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
