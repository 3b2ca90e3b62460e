"""Versioned snapshots on any Hadoop-compatible file system.

A snapshot is a set of data folders listed in a manifest.  A write puts the
new rows into fresh ``version=N`` folders first and only then writes the
manifest ``_manifests/N.json`` (through a temporary file and a rename).  A
reader takes the highest manifest, so a stopped write is never visible and a
snapshot can be rewritten from a plan that reads it.

A partitioned snapshot (for example one partition per search term) keeps a
folder per partition value and version; a write replaces only the partition
values present in the new rows and keeps the other folders of the previous
manifest.  The partition value is restored from the folder name on read.

An empty write never replaces stored rows unless the caller allows it: a source
that delivered nothing for a day must not wipe what earlier days gathered.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFESTS = "_manifests"

#: How snapshots are encoded. Joined tables repeat the texts of few songs and artists in many rows;
#: a dictionary with room for all texts of a file stores each of them once.
ENCODING = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def nullable(dt: T.DataType) -> T.DataType:
    """The same type with every field nullable, as parquet files read back."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(nullable(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, nullable(dt.valueType), True)
    return dt


def _folder_value(col: str) -> Column:
    """A partition value as a folder name: Spark's folders can't tell an empty text from NULL.

    A text of tildes only, the empty one included, gets one more tilde.
    """
    return F.regexp_replace(F.col(col), r"\A(~*)\z", "$1~")


def _true_value(col: str) -> Column:
    return F.regexp_replace(F.col(col), r"\A(~*)~\z", "$1")


class SnapshotStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file-system helpers ------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    def _write_text(self, path: str, text: str) -> None:
        tmp = self._Path(path + ".tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise OSError(f"could not publish {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- manifests ------------------------------------------------------------
    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        names = self._list(f"{self.table_root(table)}/{_MANIFESTS}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, table: str, version: int | None = None) -> dict | None:
        """The manifest of a version, by default of the current one."""
        if version is None:
            vs = self.versions(table)
            if not vs:
                return None
            version = vs[-1]
        return json.loads(self._read_text(f"{self.table_root(table)}/{_MANIFESTS}/{version}.json"))

    def version_of(self, table: str, state: str) -> int | None:
        """The latest version that was written with ``state``."""
        return next((v for v in reversed(self.versions(table)) if self.manifest(table, v).get("state") == state), None)

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def _next_version(self, table: str) -> int:
        used = set(self.versions(table))
        for pat in (f"{self.table_root(table)}/version=*", f"{self.table_root(table)}/*/version=*"):
            for st in self._fs.globStatus(self._Path(pat)) or []:
                name = st.getPath().getName()
                used.add(int(name.split("=", 1)[1]))
        return max(used, default=0) + 1

    # -- read and write -------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None, missing_ok: bool = True,
             version: int | None = None) -> DataFrame:
        """Rows of a snapshot, by default the current ones; one never written is empty with ``missing_ok``.

        Without ``schema`` the schema recorded by the writing version is used.
        """
        man = self.manifest(table, version)
        if man is None:
            if not missing_ok or schema is None:
                raise FileNotFoundError(f"no snapshot {table} under {self.root}")
            return self.spark.createDataFrame([], schema)
        if schema is None:
            schema = T.StructType.fromJson(json.loads(man["schema"]))
        paths = man["paths"]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = (self.spark.read.schema(schema).option("basePath", self.table_root(table))
              .parquet(*paths))
        return df.select([
            (_true_value(f.name) if f.name == man["partition_col"] and isinstance(f.dataType, T.StringType)
             else F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema.fields])

    def write(self, table: str, df: DataFrame, partition_col: str | None = None, state: str | None = None,
              may_empty: bool = False) -> int:
        """Write ``df`` as the next version of ``table`` and switch to it.

        Unpartitioned: the new version replaces the snapshot whole.
        Partitioned by ``partition_col``: only the partition values present in
        ``df`` are replaced; other partitions keep their current folders.
        Without ``may_empty`` an empty ``df`` leaves a stored snapshot as it is.
        ``state`` marks the version for ``version_of``.
        Returns the number of the version that is current afterwards.
        """
        version = self._next_version(table)
        base = self.table_root(table)
        if partition_col is None:
            path = f"{base}/version={version}"
            df.write.mode("errorifexists").options(**ENCODING).parquet(path)
            paths = [path]
            if not may_empty and self.exists(table) and self.spark.read.schema(df.schema).parquet(path).isEmpty():
                return self.versions(table)[-1]
        else:
            folders = {partition_col: _folder_value(partition_col)} \
                if isinstance(df.schema[partition_col].dataType, T.StringType) else {}
            (df.withColumns(folders | {"version": F.lit(version)})
               .hint("rebalance", partition_col)
               .write.mode("append").options(**ENCODING).partitionBy(partition_col, "version").parquet(base))
            written = {}
            for st in self._fs.globStatus(self._Path(f"{base}/{partition_col}=*/version={version}")) or []:
                written[st.getPath().getParent().getName()] = str(st.getPath().toString())
            prev = {"paths": []} if state else self.manifest(table) or {"paths": []}
            kept = [p for p in prev["paths"] if p.rstrip("/").split("/")[-2] not in written]
            paths = sorted(kept + list(written.values()))
        self._write_text(f"{base}/{_MANIFESTS}/{version}.json",
                         json.dumps({"version": version, "paths": paths, "partition_col": partition_col, "state": state,
                                     "schema": nullable(df.schema).json()}))
        return version

    def write_marker(self, name: str, payload: dict) -> None:
        """Record a small JSON marker (for example a finished job of a daily run)."""
        self._write_text(f"{self.root}/{name}", json.dumps(payload))

    def read_marker(self, name: str) -> dict | None:
        path = f"{self.root}/{name}"
        return json.loads(self._read_text(path)) if self._exists(path) else None
