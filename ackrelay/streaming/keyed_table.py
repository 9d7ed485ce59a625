"""A stored table that is updated in place, bucket by bucket, and switches versions at once.

Rows lie in buckets, each a folder of Parquet files. An update reads and rewrites only the
buckets that its changes fall into, so its cost depends on these and not on the whole table.
The new buckets are written beside the old ones. A small commit file, which says where every
bucket of a version lies, then makes them current in one step. Versions are numbered by the
caller, by micro-batch say, and a version that is committed already is left as it is: a
micro-batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column that names a row's bucket while it is written.
_BUCKET = "in_bucket"


def hash_bucket(buckets: int, *columns: str) -> Column:
    """Buckets by the hash of some columns. Choose as many as keep each below about a gigabyte."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("string")


class SharedFolder:
    """Small files and folders on whatever storage Spark reaches, through its own file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self.path = path
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a file under a temporary name and give it its own, so that it is never seen half written."""
        temporary = self._path(f"{name}.tmp")
        stream = self._fs.create(temporary, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temporary, self._path(name)):
            raise OSError(f"could not commit {self.path}/{name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._path(name), True)


class KeyedTable:
    """A table under ``path`` whose rows are put into buckets by the text column ``bucket``.

    Rows that an update combines must fall into one bucket. Bucket names may have letters,
    digits, ``-`` and ``.``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        self.spark, self.schema, self.bucket = spark, schema, bucket
        self.columns = [field.name for field in spark.createDataFrame([], schema).schema]
        self.folder = SharedFolder(spark, path.rstrip("/"))
        self._written: set[str] = set()
        self._superseded: list[str] = []

    def versions(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in self.folder.names("commits") if name.endswith(".json"))

    def _places(self, before: int | None = None) -> dict[str, int]:
        """For every bucket of the latest version (below ``before``), the version that wrote it."""
        versions = [version for version in self.versions() if before is None or version < before]
        return json.loads(self.folder.read(f"commits/{versions[-1]}.json")) if versions else {}

    def rows(self, buckets: set[str] | None = None, before: int | None = None) -> DataFrame:
        """The latest version's rows, or only those of some buckets.

        ``before`` asks for the version that an update to ``before`` starts from, also if
        that update is committed already. Older ones may be gone.
        """
        paths = [f"{self.folder.path}/data/{version}/{_BUCKET}={bucket}" for bucket, version in self._places(before).items()
                 if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> set[str]:
        """The buckets that rows with the columns of ``bucket`` fall into; at most as many as the table has."""
        return {row[0] for row in rows.select(self.bucket).distinct().collect()}

    def update(self, version: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               touched: set[str] | None = None) -> None:
        """Replace the touched buckets by ``merge(their rows, changes)``, unless ``version`` is committed already.

        ``changes`` must have the columns of ``bucket``. It is read twice, unless the table is
        still empty or the caller knows the buckets that it touches.
        """
        if version in self.versions():
            return
        places = self._places()
        if touched is None:
            touched = self.buckets_of(changes) if places else set()
        written = []
        if touched or not places:
            (merge(self.rows(touched), changes).select(*self.columns).withColumn(_BUCKET, self.bucket).repartition(_BUCKET)
             .write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.folder.path}/data/{version}"))
            written = [name.split("=", 1)[1] for name in self.folder.names(f"data/{version}") if name.startswith(f"{_BUCKET}=")]
        current = {bucket: at for bucket, at in places.items() if bucket not in touched} | dict.fromkeys(written, version)
        self.folder.write(f"commits/{version}.json", json.dumps(current))
        self._forget([f"data/{at}/{_BUCKET}={bucket}" for bucket, at in places.items() if bucket in touched])
        self._written |= {f"data/{version}/{_BUCKET}={bucket}" for bucket in written}

    def _forget(self, superseded: list[str]) -> None:
        """Remove what this object wrote and the last version but one has replaced; readers of the last one still need theirs."""
        for name in self._superseded:
            if name in self._written:
                self.folder.remove(name)
                self._written.discard(name)
        self._superseded = superseded
