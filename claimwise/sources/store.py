"""A store of tables whose readers switch from one whole version to the next.

Data only ever goes to new folders under ``<root>/data``. A version is one small
file under ``<root>/commits`` that lists the folders of every table, and it appears
there in one rename when all of them are written. So a reader sees all tables of a
version or none, a run that stops early leaves the last version as it was, and
older versions stay readable.

A table can be divided into buckets by a hash of its key. A change then rewrites
the buckets that it touches, and the new version takes the others over from the
version before.

One job at a time may write to a store. Folders that no version in use needs are
listed by ``unused_folders``; when to delete them is up to the store's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwise.operators.versions import latest_per_key

BUCKET = "_store_bucket"
ROWS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class StoredTable:
    """One table of a version: its folders below the store's root, with their rows."""

    schema: dict
    folders: dict[str, int]
    key: str | None = None
    buckets: int | None = None

    @property
    def rows(self) -> int:
        return sum(self.folders.values())


def _bucket_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, path: str):
        """The Hadoop file system and path of ``path`` below the root, whatever store it lies in."""
        full = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return full.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), full

    def _names(self, path: str) -> list[str]:
        files, folder = self._file(path)
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._names("commits") if name.endswith(".json")]

    def tables(self, version: int | None = None) -> dict[str, StoredTable]:
        """The tables of a version, by default the current one; none if the store is empty."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return {}
        files, path = self._file(f"commits/{version:08d}.json")
        stream = files.open(path)
        try:
            content = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {name: StoredTable(**table) for name, table in json.loads(content).items()}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.frame(self.tables(version)[name])

    def frame(self, table: StoredTable, folders: list[str] | None = None) -> DataFrame:
        """The rows of a table, committed or not, or of some of its folders."""
        schema = StructType.fromJson(table.schema)
        paths = [f"{self.root}/{f}" for f in (table.folders if folders is None else folders)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, tables: dict[str, StoredTable]) -> int:
        """Make ``tables`` the current version, in one step; returns its number."""
        version = max(self.versions(), default=0) + 1
        files, draft = self._file(f"commits/.draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps({name: asdict(table) for name, table in tables.items()}).encode()))
        out.close()
        _, final = self._file(f"commits/{version:08d}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was committed by another job")
        return version

    def write(self, df: DataFrame, key: str | None = None, buckets: int | None = None, latest: bool = False) -> StoredTable:
        """Write ``df`` to new folders, for a later ``commit``.

        With ``key`` it is divided into ``buckets``, by default one for every
        ``ROWS_PER_BUCKET`` rows. Rows with a NULL key share a bucket. With ``latest``
        only the latest version of every key is kept; it is picked once the rows of a
        bucket are together, so they are shuffled only once.
        """
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        schema = df.schema.jsonValue()
        if key is None:
            df.write.parquet(path)
            return StoredTable(schema, {folder: self.spark.read.schema(df.schema).parquet(path).count()})
        if buckets is None and latest:
            keys = df.agg(F.count_distinct(key)).first()[0]
            buckets = max(1, -(-keys // ROWS_PER_BUCKET))
        if buckets is None:
            whole = self.write(df)
            df, buckets = self.frame(whole), max(1, -(-whole.rows // ROWS_PER_BUCKET))
        placed = df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).repartition(BUCKET)
        if latest:
            placed = latest_per_key(placed, [BUCKET, key])
        placed.write.partitionBy(BUCKET).parquet(path)
        counts = self.spark.read.schema(placed.schema).parquet(path).groupBy(BUCKET).count().collect()  # one row per bucket
        return StoredTable(schema, {f"{folder}/{BUCKET}={b}": n for b, n in counts}, key, buckets)

    def rewrite(
        self, table: StoredTable, keys: DataFrame, change: Callable[[DataFrame], DataFrame], latest: bool = False
    ) -> StoredTable:
        """``table`` with the rows of all buckets that ``keys`` falls into replaced by ``change(rows)``.

        ``change`` keeps every other row as it is and adds none with other keys. A
        table that has outgrown its buckets is divided anew as a whole. ``latest`` is
        that of ``write``.
        """
        bucket = F.pmod(F.xxhash64(F.col(table.key)), F.lit(table.buckets)).cast("int")
        touched = {r[0] for r in keys.select(bucket).distinct().collect()}  # one row per bucket at most
        if table.rows > 2 * ROWS_PER_BUCKET * table.buckets:
            return self.write(change(self.frame(table)), table.key, latest=latest)
        old = [f for f in table.folders if _bucket_of(f) in touched]
        fresh = self.write(change(self.frame(table, old)), table.key, table.buckets, latest)
        kept = {f: n for f, n in table.folders.items() if f not in old}
        return StoredTable(table.schema, kept | fresh.folders, table.key, table.buckets)

    def merge(self, table: StoredTable, batch: DataFrame) -> StoredTable:
        """``table``, which holds the latest version of every key, with the versions in ``batch`` merged in."""
        return self.rewrite(table, batch, lambda rows: rows.unionByName(batch.select(*rows.columns)), latest=True)

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write all ``tables`` whole and make them the current version together."""
        return self.commit({name: self.write(df) for name, df in tables.items()})

    def history(self) -> DataFrame:
        """``(version, table_name, row_count, is_current)`` of every version that can be read."""
        versions = self.versions()
        rows = [(v, name, table.rows, v == versions[-1]) for v in versions for name, table in self.tables(v).items()]
        return self.spark.createDataFrame(rows, "version int, table_name string, row_count bigint, is_current boolean")

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Data folders that none of the last ``keep`` versions needs, stopped runs' leftovers included."""
        used = {f.split("/")[1] for v in self.versions()[-keep:] for t in self.tables(v).values() for f in t.folders}
        return [f"{self.root}/data/{name}" for name in self._names("data") if name not in used]
