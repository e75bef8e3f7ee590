"""Warehouse layer tables on any Hadoop-compatible file system.

A table lives at ``<root>/<layer>/<name>``.  Each write produces a new
*version*: a list of Parquet segment directories plus the schema, recorded
in a small commit marker ``_v<n>.commit`` that is created only after the
data is written and its checks have passed.  Readers always open the
highest committed version, so

* a failed load or a failed check leaves the previous contents readable;
* a replace never exposes a half-written table;
* an append adds one segment without rewriting the existing data.

Markers are created, never overwritten.  Plain Parquet has no transactions
across tables, so two writers of one table at once are not supported.

A table may be written in *parts* (months of flights, stations of a history):
each part has files of its own, so replacing one leaves the others' files as
they are.  Text columns may have length limits; they stay with the table, and
a longer text fails the write.  Older versions are kept until
:meth:`Warehouse.expire` removes those that the same object wrote.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.guards import fail_if
from skyledger.operators.columns import conform_types
from skyledger.operators.transforms import apply_defaults

Check = Callable[[DataFrame], None]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A session that names none uses the folder set with ``setCheckpointDir``;
    without either the job fails.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return current.rstrip("/")


def within_lengths(df: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """``df`` that fails when it is written with a text longer than its limit.

    Trailing spaces beyond the limit are allowed, as in a SQL ``VARCHAR``.
    """
    return df.withColumns({c: fail_if(F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False)), f"{c} longer than {n} characters", F.col(c))
                           for c, n in lengths.items() if c in df.columns})


def _part_of(segment: str) -> str | None:
    """Part whose rows a segment holds; None if it was not written in parts."""
    folder = segment.rpartition("/")[2]
    return unquote(folder[5:]) if folder.startswith("part=") else None


class Warehouse:
    """Layered tables under one root folder (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._io = jvm.org.apache.commons.io.IOUtils
        # What this object wrote; nothing else is ever deleted.
        self._own: set[str] = set()

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def _mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._Path(path))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._Path(path))]

    def _write_new(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._Path(path))
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _delete_own(self, path: str) -> None:
        """Remove a file or folder that this object wrote."""
        self._fs(path).delete(self._Path(path), True)

    # ------------------------------------------------------------ layout
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer folder if absent."""
        self._mkdirs(f"{self.root}/{layer}")

    def _versions(self, layer: str, name: str) -> list[int]:
        out = []
        for n in self._list(self.table_dir(layer, name)):
            if n.startswith("_v") and n.endswith(".commit"):
                out.append(int(n[2:-7]))
        return sorted(out)

    def _commit_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.table_dir(layer, name)}/_v{version:012d}.commit"

    def _commit_record(self, layer: str, name: str, version: int | None = None) -> dict | None:
        versions = self._versions(layer, name)
        if not versions:
            return None
        return json.loads(self._read_text(self._commit_path(layer, name, version or versions[-1])))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name))

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        return self._versions(layer, name)

    def _open(self, layer: str, name: str, segments: list[str], schema: T.StructType) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.table_dir(layer, name)}/{s}" for s in segments])

    def read(self, layer: str, name: str, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's rows now or as of an older version, or those of some parts."""
        record = self._commit_record(layer, name, version)
        if record is None:
            raise FileNotFoundError(f"no committed table {layer}.{name} under {self.root}")
        segments = record["segments"]
        if parts is not None:
            wanted = set(parts)
            segments = [s for s in segments if _part_of(s) in wanted]
        return self._open(layer, name, segments, T.StructType.fromJson(record["schema"]))

    # ------------------------------------------------------------ writes
    def _write_segment(self, df: DataFrame, layer: str, name: str, lengths: Mapping[str, int],
                       part: Column | None = None) -> tuple[str, list[str]]:
        """Write rows to a new folder; returns it and the segments it holds, one for each part."""
        self.ensure_layer(layer)
        seg = f"seg-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.table_dir(layer, name)}/{seg}"
        rows = within_lengths(df, lengths)
        self._own.add(path)
        try:
            if part is None:
                rows.write.mode("errorifexists").parquet(path)
                return seg, [seg]
            # Rows of a part go to few files, and a large part to several tasks.
            dealt = rows.withColumn("part", part).hint("rebalance", F.col("part"))
            dealt.write.mode("errorifexists").partitionBy("part").parquet(path)
            return seg, [f"{seg}/{folder}" for folder in sorted(self._list(path)) if folder.startswith("part=")]
        except Exception:
            self._drop_segment(layer, name, seg)
            raise

    def _drop_segment(self, layer: str, name: str, seg: str) -> None:
        path = f"{self.table_dir(layer, name)}/{seg}"
        if path in self._own and self._exists(path):
            self._delete_own(path)

    def _checked(self, layer: str, name: str, seg: str, rows: DataFrame, checks: Iterable[Check]) -> DataFrame:
        """``rows`` after their checks passed; a failed one removes the new segment."""
        try:
            for check in checks:
                check(rows)
        except Exception:
            self._drop_segment(layer, name, seg)
            raise
        return rows

    def meta(self, layer: str, name: str) -> dict:
        """Small facts recorded with the current version (e.g. loaded files)."""
        record = self._commit_record(layer, name)
        return dict(record.get("meta", {})) if record else {}

    def _commit(self, layer: str, name: str, segments: list[str], schema: T.StructType,
                attempts: int = 5, based_on: int | None = None, meta: dict | None = None,
                lengths: Mapping[str, int] | None = None) -> None:
        """Create the next version's marker.  Creation fails if another writer
        took that number first; a replace then tries the next free number,
        while an append (``based_on`` its starting version) fails rather than
        drop the other writer's rows."""
        record = json.dumps({"segments": segments, "schema": schema.jsonValue(), "meta": meta or {}, "lengths": dict(lengths or {})})
        for attempt in range(attempts):
            versions = self._versions(layer, name)
            latest = versions[-1] if versions else 0
            if based_on is not None and latest != based_on:
                raise RuntimeError(f"{layer}.{name} changed during an append (version {latest})")
            nxt = latest + 1
            try:
                self._write_new(self._commit_path(layer, name, nxt), record)
                self._own.add(self._commit_path(layer, name, nxt))
                return
            except Exception:
                if attempt == attempts - 1:
                    raise

    def refresh(self, df: DataFrame, layer: str, name: str, checks: Iterable[Check] = (),
                part: Column | None = None, lengths: Mapping[str, int] | None = None) -> DataFrame:
        """Replace a table's contents after its checks pass on the written data.

        The rows are written once to a new segment; the checks read that
        segment; only then does the table switch to it.  On failure the
        segment is removed and the previous contents stay readable.  ``part``
        names the part of each row, for :meth:`replace_parts`.  ``lengths`` are
        the table's text limits; without them it keeps those it has.
        Returns the written rows.
        """
        if lengths is None:
            lengths = (self._commit_record(layer, name) or {}).get("lengths", {})
        seg, segments = self._write_segment(df, layer, name, lengths, part)
        staged = self._checked(layer, name, seg, self._open(layer, name, segments, df.schema), checks)
        self._commit(layer, name, segments, df.schema, lengths=lengths)
        return staged

    def refresh_together(self, tables: Mapping[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        """Replace several tables of a layer after all of them are written.

        If one cannot be built, all keep their previous contents.  Returns the
        written rows by table.
        """
        written: dict[str, tuple[str, list[str]]] = {}
        try:
            for name, df in tables.items():
                written[name] = self._write_segment(df, layer, name, {})
        except Exception:
            for name, (seg, _) in written.items():
                self._drop_segment(layer, name, seg)
            raise
        for name, (_, segments) in written.items():
            self._commit(layer, name, segments, tables[name].schema)
        return {name: self._open(layer, name, segments, tables[name].schema) for name, (_, segments) in written.items()}

    def replace_parts(self, df: DataFrame, layer: str, name: str, part: Column, parts: Iterable[str],
                      checks: Iterable[Check] = ()) -> DataFrame:
        """Replace what a table holds for ``parts`` by the rows of ``df``.

        The table was written with the same ``part``; the files of its other
        parts stay as they are.  A listed part without rows becomes empty.
        Checks read the whole table as it will be; on failure it stays as it was.
        Returns the table afterwards.
        """
        parts, base = set(parts), self._versions(layer, name)[-1]
        record = self._commit_record(layer, name, base)
        if any(_part_of(s) is None for s in record["segments"]):
            raise ValueError(f"{layer}.{name} was not written in parts")
        schema = T.StructType.fromJson(record["schema"])
        seg, new = self._write_segment(df.select(*schema.names), layer, name, record.get("lengths", {}), part)
        if {_part_of(s) for s in new} - parts:
            self._drop_segment(layer, name, seg)
            raise ValueError(f"{layer}.{name}: rows outside of {sorted(parts)}")
        segments = [s for s in record["segments"] if _part_of(s) not in parts] + new
        table = self._checked(layer, name, seg, self._open(layer, name, segments, schema), checks)
        self._commit(layer, name, segments, schema, based_on=base, meta=record.get("meta"), lengths=record.get("lengths"))
        return table

    def append(self, df: DataFrame, layer: str, name: str, checks: Iterable[Check] = (),
               meta_items: dict[str, list] | None = None) -> DataFrame:
        """Add rows to a table (created if absent), keeping what it holds.

        Checks run on the new rows only; the table's length limits hold for
        them.  ``meta_items`` extends lists kept with the version (e.g. the
        files the rows came from) in the same commit as the rows.  Returns the
        new rows as written.
        """
        versions = self._versions(layer, name)
        base = versions[-1] if versions else 0
        record = self._commit_record(layer, name) or {}
        seg, new = self._write_segment(df, layer, name, record.get("lengths", {}))
        staged = self._checked(layer, name, seg, self._open(layer, name, new, df.schema), checks)
        meta = dict(record.get("meta", {}))
        for key, items in (meta_items or {}).items():
            meta[key] = sorted(set(meta.get(key, [])) | set(items))
        self._commit(layer, name, [*record.get("segments", []), *new], df.schema, based_on=base, meta=meta, lengths=record.get("lengths"))
        return staged

    def expire(self, layer: str, name: str, keep: int = 2) -> list[int]:
        """Remove a table's older versions and the files that only they used.

        The newest ``keep`` versions stay readable.  Only versions and files
        that this object wrote are removed; those of earlier runs stay.
        Returns the versions left.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        versions = self._versions(layer, name)
        old = [v for v in versions[:-keep] if self._commit_path(layer, name, v) in self._own]
        used = {v: set(self._commit_record(layer, name, v)["segments"]) for v in versions}
        needed = set().union(*[used[v] for v in versions if v not in old])
        # Markers go first, so that no version is ever listed without its files.
        for version in old:
            self._delete_own(self._commit_path(layer, name, version))
        for segment in set().union(*[used[v] for v in old]) - needed:
            if f"{self.table_dir(layer, name)}/{segment.partition('/')[0]}" in self._own:
                self._delete_own(f"{self.table_dir(layer, name)}/{segment}")
        return [v for v in versions if v not in old]

    # ------------------------------------------------------------ run markers
    def mark_done(self, scope: str, item: str) -> None:
        """Record that ``item`` of a restartable run ``scope`` is complete."""
        path = f"{self.root}/_progress/{scope}/{item}.done"
        if not self._exists(path):
            self._write_new(path, item)

    def done_items(self, scope: str) -> set[str]:
        return {n[:-5] for n in self._list(f"{self.root}/_progress/{scope}") if n.endswith(".done")}


def insert_select(warehouse: Warehouse, df: DataFrame, layer: str, name: str,
                  columns: list[str] | None = None, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Append the rows of ``df`` to a table, by column list or by position.

    The input's columns fill ``columns``, or all of the table's columns, in
    order, whatever their own names are.  Values take the table's types;
    columns that are not listed take their default, else NULL.  The table keeps
    its layout and length limits: a longer text fails the insert and leaves the
    table as it was.  One that does not exist yet takes the input's layout.
    """
    table = warehouse.read(layer, name).schema if warehouse.exists(layer, name) else None
    targets = columns or (table.names if table else df.columns)
    if len(targets) != len(df.columns):
        raise ValueError(f"{layer}.{name}: {len(df.columns)} columns given for {len(targets)}")
    unknown = set(targets) - set(table.names if table else targets)
    if unknown or len(set(targets)) != len(targets):
        raise ValueError(f"{layer}.{name}: unknown or repeated columns in {targets}")
    rows = apply_defaults(df.toDF(*targets), defaults or {})
    return warehouse.append(conform_types(rows, table) if table else rows, layer, name)


def refresh_table(warehouse: Warehouse, df: DataFrame, layer: str, name: str,
                  checks: Iterable[Check] = (), lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Replace a table in a layer (created if absent) after its checks pass.

    See :meth:`Warehouse.refresh`; the previous contents stay readable when
    the load or a check fails.
    """
    warehouse.ensure_layer(layer)
    return warehouse.refresh(df, layer, name, checks, lengths=lengths)
