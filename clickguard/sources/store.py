"""The table store: whole-table replacement, partition upserts, appends and exports.

Two table kinds live under one base folder (a catalog layer is a sub-folder):

* **Versioned tables** are replaced whole.  Each write goes to a new numbered
  version folder and becomes visible only when its ``_SUCCESS`` marker exists,
  so readers see the old or the new version, never a partial one.  Old
  versions are kept; nothing written by an earlier run is removed.
* **Partitioned tables** (the daily signal table, risk snapshots, raw loads)
  are rewritten one partition at a time with dynamic partition overwrite, so
  an upsert rewrites only the dates it touches.

Every write that depends on the table it replaces is staged first, because a
plan must never overwrite a path it is still reading.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})$")


class TableStore:
    """Tables of one warehouse folder, addressed as ``layer/name``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    # ----------------------------------------------------------------- paths
    def path(self, layer: str, name: str) -> str:
        return f"{self.base}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    def _delete_own(self, path: str) -> None:
        """Remove a staging folder that this store created in the current run."""
        fs, hpath = self._fs(path)
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def staging_path(self, name: str) -> str:
        return f"{self.base}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------ versioned tables
    def _versions(self, layer: str, name: str) -> list[int]:
        root = self.path(layer, name)
        found = []
        for child in self._children(root):
            match = _VERSION.match(child)
            if match and self._exists(f"{root}/{child}/_SUCCESS"):
                found.append(int(match.group(1)))
        return sorted(found)

    def current_version_path(self, layer: str, name: str) -> str | None:
        versions = self._versions(layer, name)
        if not versions:
            return None
        return f"{self.path(layer, name)}/v{versions[-1]:06d}"

    def _is_partitioned_table(self, path: str) -> bool:
        return any("=" in c and not c.startswith(("_", ".")) for c in self._children(path))

    def exists(self, layer: str, name: str) -> bool:
        path = self.path(layer, name)
        return self.current_version_path(layer, name) is not None or self._is_partitioned_table(path)

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``layer/name`` and return the stored rows."""
        root = self.path(layer, name)
        versions = [
            int(m.group(1)) for m in (_VERSION.match(c) for c in self._children(root)) if m
        ]
        target = f"{root}/v{(max(versions) + 1 if versions else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target).select(*df.columns)

    def read(self, layer: str, name: str, schema: StructType | str | None = None) -> DataFrame | None:
        """The current version of a versioned table, or a partitioned table, or None."""
        current = self.current_version_path(layer, name)
        target = current or self.path(layer, name)
        if current is None and not self._is_partitioned_table(target):
            return None
        if schema is None:
            return self.spark.read.parquet(target)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # Partition columns come last from the reader; restore the declared order.
        return self.spark.read.schema(schema).parquet(target).select(*schema.fieldNames())

    # ---------------------------------------------------- partitioned tables
    def write_partitions(self, df: DataFrame, layer: str, name: str, partition_col: str) -> None:
        """Overwrite exactly the partitions present in ``df`` (dynamic overwrite)."""
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        df.write.mode("overwrite").partitionBy(partition_col).parquet(self.path(layer, name))

    def append(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        only_if_empty: bool = False,
    ) -> bool:
        """Append rows; with ``only_if_empty`` the table is seeded only when it has no rows."""
        existing = self.read(layer, name)
        if only_if_empty and existing is not None and not existing.isEmpty():
            return False
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return True

    def upsert(
        self,
        updates: DataFrame,
        layer: str,
        name: str,
        keys: list[str],
        partition_col: str,
        schema: StructType,
    ) -> DataFrame:
        """Insert new keys and overwrite matched keys; never delete a stored row.

        Only the partitions (dates) that hold update keys are read and rewritten.
        Update batches with repeated keys are rejected.  If an upsert was stopped
        while it replaced partitions, the next one first puts its rows in place.
        """
        self._finish_stopped_upsert(layer, name, partition_col, schema)
        columns = [f.name for f in schema.fields]
        staged_updates = self.staging_path(f"{name}-updates")
        updates.select(*columns).write.parquet(staged_updates)
        fresh = self.spark.read.schema(schema).parquet(staged_updates)
        # Checked on the staged copy, so the update plan runs only once.
        repeated = fresh.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if repeated:
            self._delete_own(staged_updates)
            raise ValueError(f"update batch for {layer}/{name} repeats a key of {keys}")

        current = self.read(layer, name, schema)
        if current is None:
            merged = fresh
        else:
            # At most the calendar days of one batch; as literals they prune the scan.
            touched = [row[0] for row in fresh.select(partition_col).distinct().collect()]
            kept = current.where(F.col(partition_col).isin(touched)).join(fresh.select(*keys), keys, "left_anti")
            merged = kept.select(*columns).unionByName(fresh)
        staged_merge = self.staging_path(f"{name}-merge")
        merged.write.parquet(staged_merge)
        unfinished = f"{self._unfinished_upserts(layer, name)}/{staged_merge.rsplit('/', 1)[1]}"
        write_text(self.spark, unfinished, "")
        self.write_partitions(self.spark.read.schema(schema).parquet(staged_merge), layer, name, partition_col)
        self._delete_own(unfinished)
        self._delete_own(staged_updates)
        self._delete_own(staged_merge)
        stored = self.read(layer, name, schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def _unfinished_upserts(self, layer: str, name: str) -> str:
        """Folder of empty files, each named after the staged rows that an upsert is putting in place."""
        return f"{self.base}/_unfinished/{layer}/{name}"

    def _finish_stopped_upsert(self, layer: str, name: str, partition_col: str, schema: StructType) -> None:
        folder = self._unfinished_upserts(layer, name)
        found = set(self._children(folder))
        for staged in sorted(f for f in found if not f.endswith(".done") and f"{f}.done" not in found):
            rows = self.spark.read.schema(schema).parquet(f"{self.base}/_staging/{staged}")
            self.write_partitions(rows, layer, name, partition_col)
            write_text(self.spark, f"{folder}/{staged}.done", "")


def export_csv(store: TableStore, df: DataFrame, name: str, order_by: list | None = None) -> str:
    """Write a report as CSV with a header into a new export version; order survives part files."""
    root = store.path("exports", name)
    versions = [int(m.group(1)) for m in (_VERSION.match(c) for c in store._children(root)) if m]
    target = f"{root}/v{(max(versions) + 1 if versions else 1):06d}"
    out = df.orderBy(*order_by) if order_by is not None else df
    out.write.mode("errorifexists").option("header", True).csv(target)
    return target


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system; [] if it is absent."""
    fs, hpath = _hadoop(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists, so earlier files are never replaced)."""
    fs, hpath = _hadoop(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder; if ``to`` is a folder already, it goes into that one."""
    fs, hpath = _hadoop(spark, path)
    fs.rename(hpath, _hadoop(spark, to)[1])


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
