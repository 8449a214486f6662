"""Versioned publishing of tables and views.

A warehouse is a folder.  A build writes its tables into a new version folder
and then one commit file, which lists for every published relation either the
folders that hold its rows or, for a view, its definition.  Readers follow
the newest commit, so they never see half a build, and a failed build leaves
the previous tables in place.

Large tables are stored in slices, for instance by day.  A build that
replaces some slices lists the others where they already lie, so an update
writes only what it changes.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
NO_SLICE = "none"  # the slice of rows whose slice value is NULL
WHOLE = ""  # the only slice of a table that isn't sliced
COMPRESSION = "zstd"  # about half the size of Spark's default for ids and hashes


class _FS:
    """Minimal file-system access through Hadoop when available, else local."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        try:
            self.jvm = spark._jvm
            self.conf = spark._jsc.hadoopConfiguration()
        except Exception:
            self.jvm = None

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def write_text(self, path: str, text: str) -> None:
        """Write a new file that appears under its name only when complete."""
        folder, name = path.rsplit("/", 1)
        part = f"{folder}/.{name}.part"
        if self.jvm is None:
            os.makedirs(folder, exist_ok=True)
            with open(part, "w", encoding="utf-8") as f:
                f.write(text)
            os.rename(part, path)
            return
        p, fs = self._fs(part)
        stream = fs.create(p, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(p, self._fs(path)[0]):
            raise OSError(f"cannot write {path}")

    def read_text(self, path: str) -> str:
        if self.jvm is None:
            with open(path, encoding="utf-8") as f:
                return f.read()
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        if self.jvm is None:
            return sorted(os.listdir(path)) if os.path.isdir(path) else []
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p))

    def exists(self, path: str) -> bool:
        if self.jvm is None:
            return os.path.exists(path)
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def files(self, path: str) -> list[str]:
        """All files below a folder, with their whole paths."""
        if self.jvm is None:
            return sorted(os.path.join(folder, n) for folder, _, names in os.walk(path) for n in names)
        p, fs = self._fs(path)
        out, found = [], fs.listFiles(p, True)
        while found.hasNext():
            out.append(found.next().getPath().toString())
        return sorted(out)

    def set_time(self, path: str, seconds: int) -> None:
        """Set a file's modification time."""
        if self.jvm is None:
            os.utime(path, (seconds, seconds))
            return
        p, fs = self._fs(path)
        fs.setTimes(p, seconds * 1000, -1)

    def delete(self, path: str) -> None:
        if self.jvm is None:
            shutil.rmtree(path) if os.path.isdir(path) else os.remove(path)
            return
        p, fs = self._fs(path)
        fs.delete(p, True)


def new_version() -> str:
    """Sortable, unique version id."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Reads the published relations under one root folder; `begin` starts a build."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark)
        self.made: list[str] = []  # versions that this object has written

    def versions(self) -> list[str]:
        return [n for n in self.fs.list_names(f"{self.root}/{COMMITS}") if not n.startswith(".")]

    def current(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def catalog(self, version: str | None = None) -> dict[str, dict]:
        """Each published relation's entry: {"schema", "slices": {value: folder}} or {"sql", "reads"}."""
        version = version or self.current()
        return json.loads(self.fs.read_text(f"{self.root}/{COMMITS}/{version}")) if version else {}

    def tables(self, version: str | None = None) -> list[str]:
        return sorted(self.catalog(version))

    def has(self, name: str) -> bool:
        return name in self.catalog()

    def read(self, name: str, version: str | None = None, slices=None) -> DataFrame:
        """A published relation; with `slices`, only those slices of sliced tables are read, also below a view."""
        catalog = self.catalog(version)
        if name not in catalog:
            raise FileNotFoundError(f"{name} is not published under {self.root}")
        return self._resolve(catalog, name, slices)

    def _resolve(self, catalog: dict, name: str, slices=None) -> DataFrame:
        entry = catalog[name]
        if "sql" in entry:
            return self.spark.sql(entry["sql"], **{r: self._resolve(catalog, r, slices) for r in entry["reads"]})
        schema = StructType.fromJson(entry["schema"])
        folders = [f"{self.root}/v/{folder}" for value, folder in entry["slices"].items() if slices is None or value in slices or value == WHOLE]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def forget_old_versions(self) -> None:
        """Delete every file that the newest version doesn't use.

        Only versions that this object wrote are deleted.  If there are others,
        nothing is, and the error names them, so that their owner can.
        """
        newest, used = self.current(), {f for e in self.catalog().values() for f in e.get("slices", {}).values()}
        foreign = set(self.fs.list_names(f"{self.root}/v")) - set(self.made)
        if foreign:
            raise PermissionError(f"versions of earlier runs remain under {self.root}/v: {sorted(foreign)}")
        for version in self.made:
            if version != newest and self.fs.exists(f"{self.root}/{COMMITS}/{version}"):
                self.fs.delete(f"{self.root}/{COMMITS}/{version}")
            for name in self.fs.list_names(f"{self.root}/v/{version}"):
                folder = f"{version}/{name}"
                if folder in used:
                    continue
                kept = [s for s in self.fs.list_names(f"{self.root}/v/{folder}") if f"{folder}/{s}" in used]
                if not kept:
                    self.fs.delete(f"{self.root}/v/{folder}")
                    continue
                for s in self.fs.list_names(f"{self.root}/v/{folder}"):
                    if s not in kept:
                        self.fs.delete(f"{self.root}/v/{folder}/{s}")


class Build:
    """One uncommitted version: write tables, read them back, then commit all at once.

    Reading a written table back cuts its lineage, so later tables of the
    same build (marts over staged tables) do not recompute earlier ones.
    """

    def __init__(self, warehouse: Warehouse, carry: list[str] | None = None):
        """`carry` names the published relations to keep; by default all that the build doesn't rewrite."""
        self.wh = warehouse
        self.version = new_version()
        self.before = {n: e for n, e in warehouse.catalog().items() if carry is None or n in carry}
        self.catalog: dict[str, dict] = {}
        self.pins: list[str] = []
        warehouse.made.append(self.version)

    def write(self, name: str, df: DataFrame, by: Column | None = None, replace: list[str] | None = None) -> DataFrame:
        """Write a table and read it back.

        With `by`, rows are stored in a slice per value.  With `replace` too,
        `df` holds the new rows of those slices only, and all other slices
        stay as they are.
        """
        folder = f"{self.version}/{name}"
        path = f"{self.wh.root}/v/{folder}"
        slices = {} if replace is None else {v: f for v, f in self.before[name]["slices"].items() if v not in replace}
        if by is None:
            df.write.parquet(path, compression=COMPRESSION)
            slices[WHOLE] = folder
        else:
            # each task writes its own file per slice: moving all rows to one task per slice would cost another shuffle
            sliced = df.withColumn("slice", F.coalesce(by.cast("string"), F.lit(NO_SLICE)))
            sliced.write.partitionBy("slice").parquet(path, compression=COMPRESSION)
            slices |= {n.split("=", 1)[1]: f"{folder}/{n}" for n in self.wh.fs.list_names(path) if n.startswith("slice=")}
        self.catalog[name] = {"schema": json.loads(df.schema.json()), "slices": slices}
        return self.read(name)

    def define(self, name: str, sql: str, reads: list[str]) -> DataFrame:
        """Publish a view: its SQL names each relation it reads in braces."""
        self.catalog[name] = {"sql": sql, "reads": reads}
        return self.read(name)

    def read(self, name: str, slices=None) -> DataFrame:
        """A relation as it will be after the commit."""
        return self.wh._resolve({**self.before, **self.catalog}, name, slices)

    def pin(self, df: DataFrame) -> DataFrame:
        """`df` written once and read back, for frames that several steps need; gone after the build."""
        path = f"{self.wh.root}/v/{self.version}/_pinned-{uuid.uuid4().hex[:8]}"
        self.pins.append(path)
        df.write.parquet(path, compression=COMPRESSION)
        return self.wh.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> str:
        """Publish everything written, beside the relations that were published before."""
        self.wh.fs.write_text(f"{self.wh.root}/{COMMITS}/{self.version}", json.dumps({**self.before, **self.catalog}))
        for path in self.pins:
            self.wh.fs.delete(path)
        return self.version

    def discard(self) -> None:
        """Remove what an unfinished or needless build has written."""
        self.wh.made.remove(self.version)
        if self.wh.fs.exists(f"{self.wh.root}/v/{self.version}"):
            self.wh.fs.delete(f"{self.wh.root}/v/{self.version}")


def begin(warehouse: Warehouse, carry: list[str] | None = None) -> Build:
    return Build(warehouse, carry)


def slices_of(df: DataFrame, by: Column) -> list[str]:
    """The slices that the rows of `df` belong to; a table has few, such as one per day."""
    return [r[0] for r in df.select(F.coalesce(by.cast("string"), F.lit(NO_SLICE))).distinct().collect()]


def materialize(build: Build, name: str, kind: str, relation, reads: tuple[str, ...] = (), by: Column | None = None) -> DataFrame:
    """Publish a relation: a 'view' by its SQL over `reads`, a 'table' by writing the rows of a DataFrame in full."""
    if kind == "view":
        return build.define(name, relation, list(reads))
    return build.write(name, relation, by)
