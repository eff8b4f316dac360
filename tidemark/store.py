"""Keyed tables kept as Parquet snapshots, replaced by one atomic commit per run.

Plain Parquet has no MERGE or DELETE, and overwriting a path that the same plan
still reads destroys the data. So every write of a table goes to a new snapshot
directory ``v<version>[_b<tag>]`` under the table's root; Spark's job commit
writes ``_SUCCESS`` last, and readers use the newest snapshot that has it. A job
that dies half way leaves an uncommitted directory that nobody reads, so a
table is always either the old state or the new one, never a mix.

One writer per table is assumed (the jobs of this library serialise their own
writes). A run that writes a table many times keeps its last two snapshots, so a
reader has until the next write but one to finish.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A snapshot of some parts only (see KeyedTable) ends in _parts, one of added rows in _rows.
_SNAPSHOT = re.compile(r"^v(\d{12})(?:_b(\d+))?(?:_parts|_rows)?$")
# Enough for tables of some GB. Spark lists up to 32 folders without a job of its own.
PARTS = 16
# So many additions to a table are read with it, until they are folded into its parts. Folding writes
# the whole table again, so a catch-up over a season of days should come by without it.
ADDITIONS = 100


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def publish_once(spark: SparkSession, df: DataFrame, scratch: str, folder: str) -> None:
    """Write ``df`` to ``folder`` unless that exists; it appears there complete, by a rename, or not at all."""
    fs, target = _fs(spark, folder)
    if fs.exists(target):
        return
    written = f"{scratch}/{uuid.uuid4().hex}"
    df.write.parquet(written)
    fs.mkdirs(target.getParent())
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(written), target):
        raise OSError(f"can't move {written} to {folder}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; if unset, one in the session's warehouse."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


class Table:
    """A table at ``path`` whose state is its newest committed snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    # -- snapshots -------------------------------------------------------
    def _snapshots(self) -> list[tuple[int, int | None, bool]]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        committed = self._committed_names(fs)
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            m = _SNAPSHOT.match(name)
            if m and st.isDirectory():
                out.append((int(m.group(1)), int(m.group(2)) if m.group(2) else None, name in committed))
        return sorted(out)

    def _committed_names(self, fs) -> set[str]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/v*/_SUCCESS")
        found = fs.globStatus(pattern) or []
        return {st.getPath().getParent().getName() for st in found}

    def _committed(self) -> list[tuple[int, int | None]]:
        fs, root = _fs(self.spark, self.path)
        out = []
        for name in self._committed_names(fs):
            m = _SNAPSHOT.match(name)
            if m:
                out.append((int(m.group(1)), int(m.group(2)) if m.group(2) else None))
        return sorted(out)

    @staticmethod
    def _name(version: int, tag: int | None) -> str:
        return f"v{version:012d}" + ("" if tag is None else f"_b{tag}")

    def exists(self) -> bool:
        return bool(self._committed())

    def current_tag(self) -> int | None:
        """Tag of the newest committed snapshot (the micro-batch that wrote it)."""
        committed = self._committed()
        return committed[-1][1] if committed else None

    def current_path(self) -> str:
        committed = self._committed()
        if not committed:
            raise FileNotFoundError(f"table {self.path} has no committed snapshot")
        return f"{self.path}/{self._name(*committed[-1])}"

    # -- read / write ----------------------------------------------------
    def read(self) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.current_path())

    def ensure(self, schema: T.StructType | None = None) -> "Table":
        """Create the table empty when it has no snapshot; leave it alone otherwise."""
        schema = schema or self.schema
        if schema is None:
            raise ValueError("a schema is needed to create a table")
        self.schema = self.schema or schema
        if not self.exists():
            self.write(self.spark.createDataFrame([], schema))
        return self

    def write(self, df: DataFrame, tag: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Commit ``df`` as the table's new state and return a reader of it.

        The new snapshot never shares a path with any snapshot the plan of ``df``
        may read, so a table can be rewritten from its own previous state. Of the
        snapshots that this object wrote, all but the last two are deleted.
        """
        reader = self._commit(df, tag, partition_by)
        while len(self._written) > 2:
            fs, old = _fs(self.spark, self._written.pop(0))
            fs.delete(old, True)
        return reader

    def _commit(self, df: DataFrame, tag: int | None, partition_by: list[str] | None = None) -> DataFrame:
        snaps = self._snapshots()
        version = (snaps[-1][0] + 1) if snaps else 0
        target = f"{self.path}/{self._name(version, tag)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._written.append(target)
        if self.schema is None:
            self.schema = df.schema
        return self.spark.read.schema(self.schema).parquet(target)

    def drop(self) -> None:
        """Delete the whole table; only for run-scoped tables the caller created."""
        fs, root = _fs(self.spark, self.path)
        if fs.exists(root):
            fs.delete(root, True)


class KeyedTable(Table):
    """A table split by a hash of its key, so that a merge reads and writes only the parts its batch lies in.

    A merge commits one snapshot with the new state of those parts; of every part
    the newest committed state counts. Choose ``parts`` so that one part is a few
    files; it must stay the same for the life of the table.

    A job that merges again and again can instead ``add`` just the rows that change. Readers
    then get ``newest(parts, additions)``, so each addition costs what it holds, not the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, key: str, parts: int = PARTS, newest: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    ):
        super().__init__(spark, path, schema)
        self.newest = newest
        self.key = key
        self.parts = parts
        self._replaced: list[str] = []
        self._added: list[str] = []

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def part_paths(self) -> dict[int, str]:
        """The folder with the newest committed state of each part that has rows."""
        fs, _ = _fs(self.spark, self.path)
        committed = self._committed_names(fs)
        by_snapshot: dict[str, list[str]] = {name: [] for name in committed}
        for st in fs.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/v*/part=*")) or []:
            snapshot = st.getPath().getParent().getName()
            if snapshot in committed:
                by_snapshot[snapshot].append(st.getPath().getName())
        found: dict[int, str] = {}
        for name in sorted(by_snapshot):
            if name.endswith("_rows"):
                continue
            if not name.endswith("_parts"):
                found = {}
            found |= {int(part.removeprefix("part=")): f"{self.path}/{name}/{part}" for part in by_snapshot[name]}
        return found

    def _read(self, paths: dict[int, str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(path for _, path in sorted(paths.items())))

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table, or just the given parts of it."""
        if not self.exists():
            raise FileNotFoundError(f"table {self.path} has no committed snapshot")
        stored = self._read({part: path for part, path in self.part_paths().items() if parts is None or part in parts})
        if not (added := self.additions()):
            return stored
        rows = self.spark.read.schema(self.schema).parquet(*added)
        return self.newest(stored, rows if parts is None else rows.where(self._part().isin(parts)))

    def additions(self) -> list[str]:
        """The folders of rows added since the whole table was last written."""
        fs, _ = _fs(self.spark, self.path)
        names = sorted(self._committed_names(fs))
        whole = max((i for i, name in enumerate(names) if not name.endswith(("_parts", "_rows"))), default=-1)
        return [f"{self.path}/{name}" for name in names[whole + 1 :] if name.endswith("_rows")]

    def add(self, batch: DataFrame, tag: int | None = None) -> None:
        """Commit rows that ``newest`` merges into the table whenever it is read."""
        if self.newest is None:
            raise ValueError(f"table {self.path} has no rule for added rows")
        if len(self.additions()) >= ADDITIONS:
            self._fold()
        snaps = self._snapshots()
        target = f"{self.path}/{self._name(snaps[-1][0] + 1 if snaps else 0, tag)}_rows"
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        self._added.append(target)

    def _fold(self) -> None:
        """Write the table with all additions as parts, under the tag it has."""
        self.write(self.read(), self.current_tag())
        self._replaced += self._added  # deleted by the next write of parts, as replaced parts are
        self._added = []

    def parts_of(self, batch: DataFrame) -> list[int]:
        """The parts that hold the keys of ``batch``."""
        return [r.part for r in batch.select(self._part().alias("part")).distinct().collect()]

    def write(self, df: DataFrame, tag: int | None = None) -> DataFrame:
        """Commit ``df`` as the whole table."""
        return self._commit_parts(df, tag, "", self.part_paths())

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], tag: int | None = None) -> DataFrame:
        """Commit ``combine(stored, batch)`` for the parts that hold the batch's keys; the other parts stay as they are.

        ``combine`` may add and replace rows; it must not delete keys, as a part
        without rows would leave nothing to replace its old state. Only the
        numbers of the touched parts reach the driver.
        """
        if self.additions():
            self._fold()
        touched, before = set(self.parts_of(batch)), self.part_paths()
        stored = self._read({part: path for part, path in before.items() if part in touched})
        return self._commit_parts(combine(stored, batch), tag, "_parts", before)

    def _commit_parts(self, df: DataFrame, tag: int | None, suffix: str, before: dict[int, str]) -> DataFrame:
        snaps = self._snapshots()
        name = self._name(snaps[-1][0] + 1 if snaps else 0, tag) + suffix
        # Rebalancing splits large parts over several tasks and files.
        rows = df.select(*self.schema.fieldNames()).withColumn("part", self._part()).hint("rebalance", "part")
        rows.write.mode("errorifexists").partitionBy("part").parquet(f"{self.path}/{name}")
        self._written.append(f"{self.path}/{name}")
        now = self.part_paths()
        self._clean(before, now)
        return self._read(now)

    def _clean(self, before: dict[int, str], now: dict[int, str]) -> None:
        """Delete what this object wrote and the write before the last one replaced."""
        fs, _ = _fs(self.spark, self.path)
        at = self.spark._jvm.org.apache.hadoop.fs.Path
        for path in self._replaced:
            fs.delete(at(path), True)
        written = set(self._written)
        self._replaced = [path for part, path in before.items() if now.get(part) != path and path.rsplit("/", 1)[0] in written]
        for snapshot in self._written[:-2]:
            if not fs.globStatus(at(f"{snapshot}/part=*")):
                fs.delete(at(snapshot), True)
                self._written.remove(snapshot)


class Workspace:
    """The tables of one deployment (or one run), laid out by layer under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, schema: T.StructType | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(
        self, name: str, schema: T.StructType, key: str, parts: int = PARTS, newest: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, parts, newest)

    def stage(self, prefix: str, run_key: str, df: DataFrame) -> Table:
        """Write ``df`` into a scratch table named by the run; drop it after the merge.

        Each try gets its own name, so a retry never reads or removes what an
        earlier, failed try left behind.
        """
        table = Table(self.spark, f"{self.root}/tmp/{prefix}_{run_key}_{uuid.uuid4().hex[:8]}", df.schema)
        table.write(df)
        return table


class AppendTable:
    """An append-only table: each append is its own committed part directory.

    Used for landed responses and quarantined rejects, which only ever grow. An
    append never rewrites earlier parts; readers take every committed part.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._parts = Table(spark, self.path, schema)

    def committed_paths(self) -> list[str]:
        return [f"{self.path}/{Table._name(v, tag)}" for v, tag in self._parts._committed()]

    def tags(self) -> set[int]:
        return {tag for _, tag in self._parts._committed() if tag is not None}

    def read(self) -> DataFrame:
        paths = self.committed_paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, tag: int | None = None) -> None:
        self._parts._commit(df.select(*self.schema.fieldNames()), tag)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append the rows whose ``key`` is not in the table yet, so that a retried run adds nothing twice."""
        self.append(df.join(self.read().select(key), on=key, how="left_anti"))
