"""The snapshot store: immutable versions, an append-only object log, a run
log and published pointers, all plain Parquet under one root::

    <root>/data/<write>/_part=<n>/                        rows of versions that were written together
    <root>/data/<write>/all/                              rows of a version that was written alone
    <root>/meta/places/<step>/                            the folder of each version after a step
    <root>/meta/object_log/run_id=<id>/                   one partition per run
    <root>/meta/run_log/                                  call starts and outcomes
    <root>/meta/published/<namespace>/mappings/<id>/      staged name mappings
    <root>/meta/published/<namespace>/pointer/            append-only pointer log
    <root>/meta/log_summary/                              short form of the object log, if one was made
    <root>/meta/followed_notices/                         notices that stream-driven syncs acted on

Many copies are written by *one* distributed write to a bounded number of folders, and the rows
of small versions share files: thousands of objects cost no more files than a few.  Versions
appear, change and go by one write of the list of places, so readers find each of them
complete.  What no place names any more is then deleted; versions that shared a folder with
deleted ones are written again first.
A run's log rows are committed by one write that
replaces the run's partition (Spark stages the files and moves them at job
commit), so a retried commit never duplicates rows.  A published namespace
switches by appending one pointer row; readers resolve the pointer once.
We assume one writer per store and a file system with atomic rename.

Tokens: names made only of ``[A-Za-z0-9_.-]`` are used as they are; any other name (spaces,
other scripts) becomes ``x-`` plus the hex of its UTF-8 bytes, in Python and in Spark alike.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.functions.fingerprint import digest_aggregates, digest_from_aggregates
from snapshelf.functions.timefmt import copy_name
from snapshelf.plans.log_summary import LogSummary
from snapshelf.sources.listing import token_name
from snapshelf.sources.schemas import CATALOG, NOTICES, OBJECT_KEY, OBJECT_LOG, PUBLISHED, RUN_LOG

_SAFE = re.compile(r"^[A-Za-z0-9_.\-]+$")
_SAFE_SQL = r"^[A-Za-z0-9_.\-]+$"
NS, COPY = "ns", "copy"
#: Name each row's version by its tokens.
TAGS = ["_ns", "_copy"]
#: The same for rows on their way to another version.
_OLD = ["_old_ns", "_old_copy"]
PART = "_part"
#: Most folders that the versions of one write are spread over.
FOLDERS = 64


class Place(NamedTuple):
    """Where a version's rows are: a folder below the data area, whether versions share it (rows
    then carry ``TAGS``), and whether rows were erased from the version."""

    folder: str
    shared: bool
    erased: bool = False


_PLACES = "_ns string, _copy string, folder string, shared boolean, erased boolean"
Version = tuple[str, str]


def dir_token(name: str) -> str:
    """Directory token of a schema or copy name (see module docs)."""
    if _SAFE.match(name) and not name.startswith("x-"):
        return name
    return "x-" + name.encode("utf-8").hex()


def dir_token_col(name: Column) -> Column:
    """Spark expression equal to :func:`dir_token`."""
    safe = name.rlike(_SAFE_SQL) & ~name.startswith("x-")
    return F.when(safe, name).otherwise(F.concat(F.lit("x-"), F.lower(F.hex(F.encode(name, "UTF-8")))))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's state under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/snapshelf-{name}-{uuid.uuid4().hex[:12]}"


def copy_targets(spark: SparkSession, targets: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """A frame of ``(object_schema, object_name, curr_schema_name, version)``.

    It is made from an Arrow table, whose size Spark knows: a small list of
    copies is then broadcast, and rows of other objects are never shuffled.
    """
    names = [*OBJECT_KEY, "curr_schema_name", "curr_table_version"]
    types = [pa.string(), pa.string(), pa.string(), pa.int32()]
    columns = [pa.array([t[i] for t in targets], kind) for i, kind in enumerate(types)]
    return spark.createDataFrame(pa.table(columns, names))


def file_shares(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``row_count`` and ``bytes`` of each key: its share, by rows, of the files that ``rows`` names in ``_file`` and ``_file_size``."""
    parts = rows.groupBy(*keys, "_file").agg(F.count(F.lit(1)).alias("_n"), F.max("_file_size").alias("_size"))
    share = F.round(F.col("_size") * F.col("_n") / F.sum("_n").over(Window.partitionBy("_file")))
    return (parts.withColumn("_share", share).groupBy(*keys)
            .agg(F.sum("_n").alias("row_count"), F.sum("_share").cast("long").alias("bytes")))


class SnapshotStore:
    """A versioned snapshot store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_dir = f"{self.root}/data"
        self.log_dir = f"{self.root}/meta/object_log"
        self.run_log_dir = f"{self.root}/meta/run_log"
        self.published_dir = f"{self.root}/meta/published"
        self.notices_dir = f"{self.root}/meta/followed_notices"
        self.summary_dir = f"{self.root}/meta/log_summary"
        self.places_dir = f"{self.root}/meta/places"
        self._last_id = 0
        self._log = None
        self._known: tuple[int, dict[Version, Place]] = (0, {})
        self._lock = threading.RLock()

    # -- file system --------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (none if it does not exist)."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _delete_owned(self, path: str) -> bool:
        """Delete a folder of this store's data area."""
        if not path.startswith(self.data_dir + "/"):
            raise ValueError(f"refusing to delete outside the store's data area: {path}")
        fs, p = self._fs(path)
        return bool(fs.delete(p, True)) if fs.exists(p) else False

    def _delete_all(self, paths: Iterable[str]) -> int:
        """Delete many folders at once; returns how many existed."""
        with ThreadPoolExecutor(16) as pool:
            return sum(pool.map(self._delete_owned, paths))

    # -- ids and logs -------------------------------------------------------
    def new_id(self) -> int:
        """Increasing id (epoch microseconds) for log rows and sessions."""
        i = max(time.time_ns() // 1000, self._last_id + 1)
        self._last_id = i
        return i

    def object_log(self) -> DataFrame:
        """All object-log rows (empty with its schema while nothing is committed).

        The file listing is kept until this store object commits again, so the
        many steps of one sync do not list the log folder over and over.
        """
        if self._log is None:
            if not self.exists(self.log_dir):
                self._log = self.spark.createDataFrame([], OBJECT_LOG)
            else:
                df = self.spark.read.schema(OBJECT_LOG).option("basePath", self.log_dir).parquet(self.log_dir)
                self._log = df.select(*OBJECT_LOG.names)
        return self._log

    def summarise_log(self) -> int:
        """Make or extend the short form of the object log; returns how many runs were new to it.

        Full syncs and compactions then read it and the runs committed since, however long the log is.
        """
        return LogSummary(self.spark, self.summary_dir).extend(self.object_log())

    def _summarised(self) -> tuple[LogSummary, int] | None:
        """The summary and the newest run in it, if there is one."""
        if not self.exists(self.summary_dir):
            return None
        summary = LogSummary(self.spark, self.summary_dir)
        through = summary.through()
        return None if through is None else (summary, through)

    def version_log(self, keep: int = 0) -> DataFrame:
        """Rows that tell as much about versions, and their use by the ``keep`` newest runs, as the whole object log."""
        found = self._summarised()
        if found is None:
            return self.object_log()
        return found[0].short_log(keep).unionByName(self.object_log().filter(F.col("run_id") > found[1]))

    def _check_unsummarised(self, run_id: int) -> None:
        found = self._summarised()
        if found is not None and run_id <= found[1]:
            raise ValueError(f"run {run_id} is not newer than run {found[1]}, up to which the log is summarised")

    def run_log(self) -> DataFrame:
        if not self.exists(self.run_log_dir):
            return self.spark.createDataFrame([], RUN_LOG)
        return self.spark.read.schema(RUN_LOG).parquet(self.run_log_dir)

    def commit_run(self, rows: DataFrame, run_id: int) -> None:
        """Commit the log rows of one run: all or nothing, and a retry replaces
        the run's partition instead of appending its rows twice."""
        self._check_unsummarised(run_id)
        out = rows.select(*OBJECT_LOG.names).filter(F.col("run_id") == F.lit(run_id))
        (out.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id").parquet(self.log_dir))
        self._log = None

    def add_runs(self, rows: DataFrame, calls: DataFrame) -> None:
        """Take over whole runs of another store's object log in one commit, then rows of its run log."""
        if self.exists(self.summary_dir) and (oldest := rows.agg(F.min("run_id")).collect()[0][0]) is not None:
            self._check_unsummarised(oldest)
        (rows.select(*OBJECT_LOG.names).repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id").parquet(self.log_dir))
        self._log = None
        calls.select(*RUN_LOG.names).coalesce(1).write.mode("append").parquet(self.run_log_dir)

    def adopt_log(self, rows: DataFrame) -> None:
        """Start a new store from an existing object log (all runs in one write)."""
        if self.exists(self.log_dir):
            raise FileExistsError(f"{self.log_dir} already holds a log")
        rows.select(*OBJECT_LOG.names).repartition("run_id").write.partitionBy("run_id").parquet(self.log_dir)
        self._log = None

    def log_call(self, method: str, status: str, message: str, session_id: int,
                 scheduler_session_id: int | None = None, partition_id: int | None = None) -> None:
        """Append one run-log row (a call's ``BEGIN``, ``END`` or ``FAILURE``)."""
        row = (self.new_id(), dt.datetime.now(dt.timezone.utc), scheduler_session_id or session_id,
               session_id, partition_id, method, status, message)
        self.spark.createDataFrame([row], RUN_LOG).coalesce(1).write.mode("append").parquet(self.run_log_dir)

    def next_run_id(self, at: dt.datetime) -> int:
        """Run id: epoch milliseconds of ``at``, and above every logged run."""
        last = self.object_log().agg(F.max("run_id")).collect()[0][0]
        ms = int(at.timestamp() * 1000)
        return ms if last is None else max(ms, int(last) + 1)

    # -- versions -----------------------------------------------------------
    def _places(self) -> dict[Version, Place]:
        """Place of every version in the store, by ``(ns token, copy token)``."""
        with self._lock:
            steps = sorted((int(d) for d in self.list_dirs(self.places_dir)), reverse=True)
            step = next((n for n in steps if n == self._known[0] or self.exists(f"{self.places_dir}/{n:012d}/_SUCCESS")), 0)
            if step == 0:
                return self._first_places()
            if step != self._known[0]:
                t = self.spark.read.schema(_PLACES).parquet(f"{self.places_dir}/{step:012d}").toArrow()
                ns, copy, *place = (t.column(c).to_pylist() for c in t.column_names)
                self._known = step, dict(zip(zip(ns, copy, strict=True), map(Place, *place), strict=True))
            return self._known[1]

    def _first_places(self) -> dict[Version, Place]:
        """Versions of a store without a list of places: it kept each in a folder ``ns=<..>/copy=<..>``,
        with ``~`` and a number in the name after rows were erased."""
        found = []
        for folder in self._data_folders(f"{NS}=*/{COPY}=*"):
            ns, copy, form = re.fullmatch(rf"{NS}=([^/]+)/{COPY}=([^/~]+)~?(\d*)", folder).groups()
            found.append((int(form or 0), (ns, copy), folder))
        return {version: Place(folder, False, form > 0) for form, version, folder in sorted(found)}

    def _data_folders(self, pattern: str = "*/*") -> list[str]:
        fs, p = self._fs(f"{self.data_dir}/{pattern}")
        return ["/".join(s.getPath().toString().rsplit("/", 2)[1:]) for s in fs.globStatus(p) or [] if s.isDirectory()]

    def _place(self, new: dict[Version, Place], gone: Iterable[Version] = ()) -> None:
        """Switch readers to the ``new`` places, without the versions in ``gone``, by one write."""
        with self._lock:
            held = self._places() | new
            for version in gone:
                held.pop(version, None)
            step = max(map(int, self.list_dirs(self.places_dir)), default=0) + 1
            self._frame(held).coalesce(1).write.parquet(f"{self.places_dir}/{step:012d}")
            self._known = step, held

    def _frame(self, places: dict[Version, Place]) -> DataFrame:
        columns = [[v[0] for v in places], [v[1] for v in places], *([p[i] for p in places.values()] for i in range(3))]
        kinds = [pa.string()] * 3 + [pa.bool_()] * 2
        return self.spark.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                   [*TAGS, "folder", "shared", "erased"]))

    def rewritten_versions(self) -> set[Version]:
        """Tokens of the versions from which rows were erased, so that what the log says of their content no longer holds."""
        return {version for version, place in self._places().items() if place.erased}

    def write_versions(self, rows: DataFrame, targets: DataFrame, keys: Sequence[str] = OBJECT_KEY) -> None:
        """Write the rows of every targeted object as its new version, in one job.

        ``rows`` is a long table (``keys`` plus payload); ``targets`` maps a
        key to ``curr_schema_name`` and ``curr_table_version``.  An unlogged
        copy that a failed attempt left of a targeted version is replaced, and every other
        version stays as it is.  A target without rows becomes an empty version.
        """
        named = targets.select(*keys, dir_token_col(F.col("curr_schema_name")).alias(TAGS[0]),
                               dir_token_col(copy_name(F.col("object_name"), F.col("curr_table_version"))).alias(TAGS[1]))
        self.write_named(rows, named.distinct().toArrow(), keys)

    def write_named(self, rows: DataFrame, named: pa.Table, keys: Sequence[str]) -> None:
        """:meth:`write_versions` for versions that ``named`` gives by ``keys`` and their tokens (``TAGS``)."""
        self.delete_versions(zip(*(named.column(c).to_pylist() for c in TAGS), strict=True))
        self._place(self._write_shared(rows, named, keys))

    def _write_shared(self, rows: DataFrame, named: pa.Table, keys: Sequence[str]) -> dict[Version, Place]:
        """Write ``rows`` to new folders, each for some of the versions in ``named``; returns their places."""
        if clash := {*TAGS, PART} & ({c.lower() for c in rows.columns} - set(keys)):
            raise ValueError(f"payload columns clash with the store layout: {', '.join(sorted(clash))}")
        versions = list(zip(*(named.column(c).to_pylist() for c in TAGS), strict=True))
        if not versions:
            return {}
        # Neighbours share a folder, as versions of one dated schema often go together.
        order = sorted(set(versions))
        parts = min(len(order), FOLDERS)
        part = {version: i * parts // len(order) for i, version in enumerate(order)}
        targets = self.spark.createDataFrame(named.append_column(PART, pa.array([part[v] for v in versions], pa.int32())))
        write = uuid.uuid4().hex
        # REBALANCE lets AQE gather each folder into few files while still splitting a hot
        # object's rows over many tasks.  Sorted rows let readers of one version skip the others.
        out = rows.join(F.broadcast(targets), list(keys)).drop(*keys).hint("rebalance", PART).sortWithinPartitions(PART, *TAGS)
        out.write.partitionBy(PART).parquet(f"{self.data_dir}/{write}")
        written = set(self.list_dirs(f"{self.data_dir}/{write}"))
        places = {v: Place(f"{write}/{PART}={n}", True) for v, n in part.items() if f"{PART}={n}" in written}
        if len(places) < len(part):
            places |= dict.fromkeys(part.keys() - places.keys(), self._write_nothing(out.drop(PART, *TAGS).schema))
        return places

    def _write_nothing(self, payload: T.StructType) -> Place:
        """A new folder for any number of versions without rows."""
        folder = f"{uuid.uuid4().hex}/empty"
        tagged = T.StructType([*payload.fields, *(T.StructField(c, T.StringType()) for c in TAGS)])
        self.spark.createDataFrame([], tagged).coalesce(1).write.parquet(f"{self.data_dir}/{folder}")
        return Place(folder, True)

    def write_empty(self, copies: Iterable[tuple[str, str]], payload: T.StructType) -> None:
        """Make those of ``copies``, as ``(schema, copy)``, that the store lacks versions without rows."""
        have = self._places()
        if new := {(dir_token(s), dir_token(c)) for s, c in copies} - have.keys():
            self._place(dict.fromkeys(new, self._write_nothing(payload)))

    def _alike(self, folders: Iterable[str]) -> list[tuple[T.StructType, list[str]]]:
        """Folders grouped by the columns of their files, as the files' footers tell them."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()

        def columns(folder: str) -> str:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.data_dir}/{folder}")
            return jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooters(conf, path).get(0).getParquetMetadata().getFileMetaData().toString()

        folders, groups = list(folders), {}
        with ThreadPoolExecutor(16) as pool:
            for folder, found in zip(folders, pool.map(columns, folders), strict=True):
                groups.setdefault(found, []).append(folder)
        return [(self.spark.read.parquet(f"{self.data_dir}/{some[0]}").schema, some) for some in groups.values()]

    def _found(self, versions: Iterable[Version]) -> dict[Version, Place]:
        held, out = self._places(), {}
        for version in versions:
            if version not in held:
                raise FileNotFoundError(f"no version {'/'.join(version)} in {self.data_dir}")
            out[version] = held[version]
        return out

    def _by_folder(self, places: dict[Version, Place]) -> dict[str, list[Version]]:
        out = {}
        for version, place in places.items():
            out.setdefault(place.folder, []).append(version)
        return out

    def _read(self, places: dict[Version, Place], columns: T.StructType, *more: Column) -> DataFrame:
        """``columns`` of the rows at ``places``, null where a version lacks them, with ``TAGS`` and ``more``."""
        tags = [T.StructField(c, T.StringType()) for c in TAGS]
        payload = [F.col(f"`{f.name}`") for f in columns.fields if f.name not in TAGS]
        schema = T.StructType([*(f for f in columns.fields if f.name not in TAGS), *tags])
        held, out = self._by_folder(self._places()), None
        for shared in (True, False):
            here = {v: p for v, p in places.items() if p.shared == shared}
            if not here:
                continue
            folders = self._by_folder(here)
            rows = self.spark.read.schema(schema).parquet(*[f"{self.data_dir}/{f}" for f in folders])
            if not shared:
                at = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+$", 1).alias("folder")
                rows = rows.select(*payload, *more, at).join(F.broadcast(self._frame(here).select(*TAGS, "folder")), "folder").drop("folder")
            else:
                rows = rows.select(*payload, *TAGS, *more)
                if any(len(some) < len(held[f]) for f, some in folders.items()):
                    rows = rows.join(F.broadcast(self._frame(here).select(*TAGS)), TAGS, "left_semi")
            out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], schema) if out is None else out

    def read_alike(self, versions: Iterable[Version]) -> Iterator[tuple[list[Version], DataFrame]]:
        """Rows of versions given by their tokens, in one frame for all versions with the same columns.

        Yields the versions in each frame with it; its columns ``TAGS`` hold the tokens of each row's version.
        """
        places = self._found(versions)
        at = self._by_folder(places)
        for schema, folders in self._alike(at):
            some = [version for folder in folders for version in at[folder]]
            yield some, self._read({v: places[v] for v in some}, schema)

    def read_each(self, copies: Iterable[tuple[str, str]], use: Callable[[tuple[str, str], DataFrame], None]) -> None:
        """Call ``use`` with each of ``copies``, given as ``(schema, copy)``, and its rows; no job runs to find a version's columns."""
        names = {(dir_token(schema), dir_token(copy)): (schema, copy) for schema, copy in copies}
        places = self._found(names)
        at = self._by_folder(places)
        with ThreadPoolExecutor(16) as pool:
            for schema, folders in self._alike(at):
                def open_folder(folder: str, schema: T.StructType = schema) -> None:
                    rows = self.spark.read.schema(schema).parquet(f"{self.data_dir}/{folder}")
                    for version in at[folder]:
                        use(names[version], self._only(rows, version, places[version]))

                list(pool.map(open_folder, folders))

    @staticmethod
    def _only(rows: DataFrame, version: Version, place: Place) -> DataFrame:
        """The rows of one version among those of its folder."""
        if not place.shared:
            return rows
        return rows.filter((F.col(TAGS[0]) == version[0]) & (F.col(TAGS[1]) == version[1])).drop(*TAGS)

    def _write_again(self, source: SnapshotStore, names: dict[Version, Version],
                     change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[Version, Place]:
        """Write the rows of stored versions to new folders, in one job for all versions with the same columns; returns the places of the new names."""
        out = {}
        for versions, rows in source.read_alike(names):
            named = pa.table([pa.array(c, pa.string()) for c in zip(*[(*v, *names[v]) for v in versions], strict=True)], [*_OLD, *TAGS])
            out |= self._write_shared(change(rows).withColumnsRenamed(dict(zip(TAGS, _OLD, strict=True))), named, _OLD)
        return out

    def copy_versions(self, copies: Iterable[tuple[str, str, str, str]], source: SnapshotStore | None = None) -> None:
        """Write stored versions again as new ones, each with its own columns and types.

        ``copies`` holds ``(schema, copy, new schema, new copy)``; the first two are looked up in ``source``
        (default: this store).  Callers check first that no log row of this store names the new ones.
        """
        names = {(dir_token(a), dir_token(b)): (dir_token(c), dir_token(d)) for a, b, c, d in copies}
        if names:
            self.delete_versions(names.values())
            self._place(self._write_again(source or self, names))

    def write_version(self, rows: DataFrame, schema: str, copy: str) -> tuple[int, str]:
        """Write ``rows`` as one version; returns how many were written, and their digest.

        Both are observed while the rows go to their files, after the last shuffle: a task that runs
        again there counts once, and the new files need not be read.
        """
        version, place = (dir_token(schema), dir_token(copy)), Place(f"{uuid.uuid4().hex}/all", False)
        seen = Observation(f"copy-{uuid.uuid4().hex}")
        (rows.hint("rebalance").observe(seen, *digest_aggregates(rows.schema))
             .write.parquet(f"{self.data_dir}/{place.folder}"))
        with self._lock:
            self.delete_versions([version])
            self._place({version: place})
        totals = self.spark.createDataFrame([tuple(seen.get[c] for c in ("_fp_n", "_fp_s1", "_fp_s2"))],
                                            "_fp_n long, _fp_s1 decimal(38,0), _fp_s2 decimal(38,0)")
        return tuple(totals.select("_fp_n", digest_from_aggregates(rows.schema)).collect()[0])

    def read_version(self, schema: str, copy: str, payload: T.StructType | None = None) -> DataFrame:
        """Rows of one stored version in the schema it was written with.
        ``payload`` gives the schema of the empty result for a version that the store lacks."""
        version = dir_token(schema), dir_token(copy)
        if version not in self._places() and payload is not None:
            return self.spark.createDataFrame([], payload)
        place = self._found([version])[version]
        return self._only(self.spark.read.parquet(f"{self.data_dir}/{place.folder}"), version, place)

    def read_versions(self, targets: list[tuple[str, str, str, int]]) -> DataFrame | None:
        """Rows of many versions at once, tagged with their key and version,
        plus each row's file path and size.  ``targets`` holds
        ``(object_schema, object_name, curr_schema_name, version)``; versions
        that the store lacks hold no rows.  ``None`` when it has none of them."""
        have, places, found = self._places(), {}, []
        for schema, name, ns, version in targets:
            tokens = dir_token(ns), dir_token(f"{name}_{int(version):06d}")
            if place := have.get(tokens):
                places[tokens] = place
                found.append((*tokens, schema, name, int(version)))
        if not found:
            return None
        kinds = [*[pa.string()] * 4, pa.int32()]
        keys = self.spark.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                                   [*TAGS, *OBJECT_KEY, "table_version"]))
        columns = self.spark.read.parquet(*[f"{self.data_dir}/{f}" for f in self._by_folder(places)]).schema
        df = self._read(places, columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_file_size"))
        return (df.join(F.broadcast(keys), TAGS)
                  .select(*OBJECT_KEY, "table_version", *[F.col(f"`{c}`") for c in columns.names if c not in TAGS], "_file", "_file_size"))

    def list_copies(self) -> list[Version]:
        """``(ns token, copy token)`` of every version in the store."""
        return list(self._places())

    def copies(self) -> DataFrame:
        """:meth:`list_copies` as a frame with the columns ``ns`` and ``copy``."""
        return self._frame(self._places()).select(F.col(TAGS[0]).alias(NS), F.col(TAGS[1]).alias(COPY))

    def finish_rewrites(self) -> int:
        """Delete the folders that hold no version, as stopped writes and deletions leave them; returns how many there were."""
        used = {place.folder for place in self._places().values()}
        writes = {folder.partition("/")[0] for folder in used}
        unused = [d for d in self.list_dirs(self.data_dir) if d not in writes]
        unused += [f for f in self._data_folders() if f not in used and f.partition("/")[0] in writes]
        return self._delete_all(f"{self.data_dir}/{folder}" for folder in unused)

    def scan_versions(self, columns: str, only: Iterable[Version] | None = None) -> DataFrame:
        """``columns``, given with their types, of all stored rows, with the tokens ``ns`` and ``copy`` of their version.

        Versions without such a column hold nulls there.  ``only`` names the versions to read by their tokens.
        """
        places = self._places() if only is None else self._found(only)
        return self._read(places, T.StructType.fromDDL(columns)).withColumnsRenamed(dict(zip(TAGS, (NS, COPY), strict=True)))

    def rewrite_versions(self, tokens: Iterable[Version], change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change(rows)`` in the place of the rows of versions given as ``(ns token, copy token)``.

        ``change`` gets the rows of many versions at once and keeps their columns ``TAGS``.

        New rows are written beside the old ones, in full, and all take their place at once.  Readers
        find one or the other; those still at the old files when these are deleted fail and can start again.
        """
        self._replace(self._found(tokens), change)

    def _replace(self, places: dict[Version, Place], change: Callable[[DataFrame], DataFrame] | None) -> None:
        """Change or, without ``change``, delete versions, and delete the folders they were in.  Others there move to new folders."""
        if not places:
            return
        held, folders = self._places(), self._by_folder(places)
        beside = {v: v for v, p in held.items() if p.folder in folders and v not in places}
        new = {v: p._replace(erased=held[v].erased) for v, p in self._write_again(self, beside).items()}
        if change is not None:
            new |= {v: p._replace(erased=True) for v, p in self._write_again(self, {v: v for v in places}, change).items()}
        self._place(new, places if change is None else ())
        self._delete_all(f"{self.data_dir}/{folder}" for folder in folders)

    def replace_unlogged(self, copies: Iterable[tuple[str, str]]) -> None:
        """Remove copies, given as ``(schema, copy)``, that a stopped attempt left
        behind; callers check first that no log row names them."""
        self.delete_versions((dir_token(schema), dir_token(copy)) for schema, copy in copies)

    def catalog(self, catalog_name: str = "SNAPSHOT_DB") -> DataFrame:
        """Listing of the store in catalog form: one row per version
        with its dated schema, copy name, bytes, rows and last change.

        A version's bytes are its share of its files, by rows.
        """
        places = self._places()
        if not places:
            return self.spark.createDataFrame([], CATALOG)
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .load([f"{self.data_dir}/{f}" for f in self._by_folder(places)])
                 .groupBy(F.regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1).alias("folder")).agg(F.max("modificationTime").alias("last_altered")))
        rows = self._read(places, T.StructType([]), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_file_size"))
        return (self._frame(places).join(files, "folder").join(file_shares(rows, TAGS), TAGS, "left")
                .select(F.lit("BASE TABLE").alias("object_type"), F.lit(catalog_name).alias("object_catalog"),
                        token_name(F.col(TAGS[0])).alias("object_schema"), token_name(F.col(TAGS[1])).alias("object_name"),
                        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                        F.col("last_altered").cast("timestamp")))

    def delete_versions(self, tokens: Iterable[Version]) -> int:
        """Delete versions, given as ``(ns token, copy token)``; returns how many there were."""
        held = self._places()
        found = {(ns, copy): held[ns, copy] for ns, copy in tokens if (ns, copy) in held}
        self._replace(found, None)
        return len(found)

    def version_bytes(self, schema: str, copy: str) -> int:
        """Size of the files of one version that was written alone; 0 if the store lacks it."""
        place = self._places().get((dir_token(schema), dir_token(copy)))
        if place is None:
            return 0
        fs, p = self._fs(f"{self.data_dir}/{place.folder}")
        return int(fs.getContentSummary(p).getLength())

    # -- notices ------------------------------------------------------------
    def followed_notices(self) -> DataFrame:
        """Notices that stream-driven syncs have acted on, at least the newest of each object."""
        if not self.exists(self.notices_dir):
            return self.spark.createDataFrame([], NOTICES)
        return self.spark.read.schema(NOTICES).parquet(self.notices_dir)

    def follow_notices(self, notices: DataFrame) -> None:
        notices.select(*NOTICES.names).coalesce(1).write.mode("append").parquet(self.notices_dir)

    # -- published layer ----------------------------------------------------
    def _pub(self, namespace: str) -> str:
        return f"{self.published_dir}/{dir_token(namespace)}"

    def _pointer(self, namespace: str) -> DataFrame | None:
        path = f"{self._pub(namespace)}/pointer"
        if not self.exists(path):
            return None
        return self.spark.read.schema("seq long, run_id long, mapping string, created_ts timestamp").parquet(path)

    def published(self, namespace: str) -> DataFrame:
        """The current name mapping of ``namespace`` (empty if never published)."""
        ptr = self._pointer(namespace)
        cur = None if ptr is None else ptr.orderBy(F.col("seq").desc()).limit(1).collect()
        if not cur:
            return self.spark.createDataFrame([], PUBLISHED)
        return self.spark.read.schema(PUBLISHED).parquet(cur[0]["mapping"])

    def switch_published(self, namespace: str, mapping: DataFrame) -> None:
        """Stage ``mapping`` in full, then switch to it with one pointer row."""
        ptr = self._pointer(namespace)
        last = None if ptr is None else ptr.agg(F.max("seq")).collect()[0][0]
        seq = 1 if last is None else int(last) + 1
        staged = f"{self._pub(namespace)}/mappings/{seq:09d}-{uuid.uuid4().hex[:8]}"
        now = dt.datetime.now(dt.timezone.utc)
        m = mapping.select("view_schema", "view_name", "base_schema", "base_table", "run_id",
                           F.lit(now).cast("timestamp").alias("created_ts"))
        m.write.mode("errorifexists").parquet(staged)
        run_ids = [r[0] for r in mapping.select("run_id").distinct().limit(2).collect()]
        rid = run_ids[0] if len(run_ids) == 1 else None
        (self.spark.createDataFrame([(seq, rid, staged, now)],
                                    "seq long, run_id long, mapping string, created_ts timestamp")
             .coalesce(1).write.mode("append").parquet(f"{self._pub(namespace)}/pointer"))

    def published_namespaces(self) -> list[str]:
        return self.list_dirs(self.published_dir)

    def published_versions(self) -> DataFrame:
        """Versions any current published mapping points at, as
        ``(object_schema, object_name, curr_schema_name, curr_table_version)``."""
        out = self.spark.createDataFrame(
            [], "object_schema string, object_name string, curr_schema_name string, curr_table_version int")
        for token in self.published_namespaces():
            ptr_path = f"{self.published_dir}/{token}/pointer"
            if not self.exists(ptr_path):
                continue
            ptr = self.spark.read.schema("seq long, run_id long, mapping string, created_ts timestamp").parquet(ptr_path)
            cur = ptr.orderBy(F.col("seq").desc()).limit(1).collect()
            if not cur:
                continue
            m = self.spark.read.schema(PUBLISHED).parquet(cur[0]["mapping"])
            v = F.regexp_extract("base_table", r"_(\d+)$", 1).cast("int")
            ok = F.col("base_table") == copy_name(F.col("view_name"), v)
            out = out.unionByName(m.filter(ok).select(F.col("view_schema").alias("object_schema"),
                                                      F.col("view_name").alias("object_name"),
                                                      F.col("base_schema").alias("curr_schema_name"),
                                                      v.alias("curr_table_version")))
        return out
