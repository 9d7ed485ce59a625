"""A stored table in Spark's own buckets, for updates that touch rows all over it.

Rows lie in buckets by the hash of one key. A join on that key sends only the other side to
the buckets, if that side is read from files, and the joined rows are written where they are:
an update moves what changes and never the table. As in :mod:`ackrelay.streaming.keyed_table`,
every version is written beside the one before and made current by a small commit file, and a
version that is committed already is left as it is.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ackrelay.streaming.keyed_table import SharedFolder

#: Rows that a bucket holds at first, at most, unless a key has more; one task sorts a bucket.
BUCKET_ROWS = 250_000
LEAST_BUCKETS = 16


class ClusteredTable:
    """A table under ``path`` in buckets by ``key``. Spark knows its versions as tables until :meth:`close`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.schema, self.key = spark, schema, key
        self.folder = SharedFolder(spark, path.rstrip("/"))
        self._name = f"clustered_{uuid.uuid4().hex}"
        self._known: set[int] = set()
        self._written: set[int] = set()

    def versions(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in self.folder.names("commits") if name.endswith(".json"))

    def _commit(self, version: int) -> dict[str, int]:
        """The version whose files hold the rows of ``version``, and their number of buckets."""
        return json.loads(self.folder.read(f"commits/{version}.json"))

    def _table(self, data: int, buckets: int) -> str:
        name = f"{self._name}_{data + 1}"
        if data not in self._known:
            place = f"{self.folder.path}/data/{data}".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
                           f"CLUSTERED BY ({self.key}) INTO {buckets} BUCKETS LOCATION '{place}'")
            self._known.add(data)
        return name

    def rows(self, before: int | None = None) -> DataFrame:
        """The latest version's rows, or those that the update to ``before`` starts from. Older ones may be gone."""
        versions = [version for version in self.versions() if before is None or version < before]
        return self.spark.table(self._table(**self._commit(versions[-1])))

    def replace(self, version: int, rows: DataFrame) -> None:
        """Make ``rows`` the table's rows, unless ``version`` is committed already."""
        versions = self.versions()
        if version in versions:
            return
        if versions:
            buckets = self._commit(versions[-1])["buckets"]
        else:
            buckets = max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
            rows = rows.repartition(buckets, self.key)
        rows.write.insertInto(self._table(version, buckets), overwrite=True)
        self._written.add(version)
        self._make_current(version, {"data": version, "buckets": buckets})

    def keep(self, version: int) -> None:
        """Commit ``version`` with the rows of the one before."""
        versions = self.versions()
        if version not in versions:
            self._make_current(version, self._commit(versions[-1]))

    def _make_current(self, version: int, commit: dict[str, int]) -> None:
        self.folder.write(f"commits/{version}.json", json.dumps(commit))
        # Readers of the last version but one still need its files; of the older ones, this object removes what it wrote.
        needed = {self._commit(version)["data"] for version in self.versions()[-2:]}
        for data in self._written - needed:
            self._forget(data)
            self.folder.remove(f"data/{data}")
        self._written &= needed

    def _forget(self, data: int) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name}_{data + 1}")
        self._known.discard(data)

    def close(self) -> None:
        """Take the versions out of the session's catalog; their files stay."""
        for data in list(self._known):
            self._forget(data)
