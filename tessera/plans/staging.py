"""Stages: isolated, named sets of tables that can be published to ``main``.

Storage is plain Parquet in write-once load folders; the catalog is Spark's own.

* A table's rows live in load folders ``<root>/<namespace>/<table>/<load_id>/``
  that are never modified once written.
* A stage (a *ref*) is a Spark database ``<ref>__<namespace>``. Each table in it
  is a view over the load folders it currently consists of. The view records
  those folders, and the folders it started from when the stage was opened, as
  table properties.
* Replacing a table writes one new load and points the view at it alone;
  appending writes one new load and adds it to the view.
* Many small appends can be stored together: each has a folder of its own in one load, and the
  view names them all by one pattern.
* A stream adds a folder of numbered batches, which is attached once. A ref records
  which batches of it belong to a table by their first and last number, so a view's
  text doesn't grow with the stream.
* Opening a stage copies the load lists of the source ref, so later writes to
  either side stay invisible to the other. Of a stream it has the batches written so far.
* Publishing checks that ``main`` still has, for every table the stage changed,
  the loads the stage started from, and only then repoints ``main``'s views.
  Batches that a stream wrote to ``main`` since are no conflict: the stage has not
  seen them, so they stay, and the stream goes on after them. No data is copied.
  If repointing breaks off partway, the views already changed are put back.

Limits: a reader may see some tables repointed before others while a publish
runs; a driver that dies between two views leaves both states; the conflict check
assumes one publisher at a time; views outlive the application only with a
persistent metastore. :meth:`Warehouse.reclaim` deletes only superseded load folders that the
same ``Warehouse`` object wrote; those of earlier runs stay.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN = "main"
_NAME = re.compile(r"^[a-z][a-z0-9_]*$")
_LOADS = "tessera.loads"
_BASE = "tessera.base"
_ROOT = "tessera.root"
_BATCH_DIGITS = 12
#: Folders of a load that was stored in parts, each holding the rows of one value.
_PARTS = "tessera_part=*"


class PublishConflict(RuntimeError):
    """Raised when ``main`` changed a table after the stage being published was opened."""


class PublishFailed(RuntimeError):
    """Raised when publishing broke off partway; every table is as it was before. The cause is chained."""


class StageError(RuntimeError):
    """Raised for a missing stage or table, or an invalid name."""


def _check_name(kind: str, name: str) -> str:
    if not _NAME.match(name) or "__" in name:
        raise StageError(f"{kind} name {name!r} must match [a-z][a-z0-9_]* without '__'")
    return name


class Batches(NamedTuple):
    """The batches of ``folder`` from ``first`` to ``last``; without ``last`` all that follow, for ever
    if a stream writes them."""

    folder: str
    first: int = 0
    last: int | None = None
    streamed: bool = False

    @staticmethod
    def read(load: str) -> Batches | None:
        """The batches that a load list names, ``folder/*``, ``folder/3..`` or ``folder/3..8``; None for a plain load."""
        folder, slash, numbers = load.partition("/")
        if not slash or numbers == _PARTS:
            return None
        first, dots, last = numbers.partition("..")
        return Batches(folder, int(first), int(last) if last else None, True) if dots else Batches(folder)

    def __str__(self) -> str:
        return f"{self.folder}/{self.first}..{'' if self.last is None else self.last}" if self.streamed else f"{self.folder}/*"

    def globs(self) -> list[str]:
        """Path patterns of the batches, and of the empty first one that holds the columns."""
        if not self.streamed:
            return [f"{self.folder}/*"]
        last = 10**_BATCH_DIGITS - 1 if self.last is None else self.last
        numbers = _number_globs(f"{self.first:0{_BATCH_DIGITS}}", f"{last:0{_BATCH_DIGITS}}") if last >= self.first else []
        return [f"{self.folder}/start", *(f"{self.folder}/batch-{n}" for n in numbers)]


def _load_paths(load: str) -> list[str]:
    batches = Batches.read(load)
    return batches.globs() if batches else [load]


def _number_globs(first: str, last: str) -> list[str]:
    """Patterns that match the numbers from ``first`` to ``last``, both with the same number of digits."""
    rest = len(first) - 1
    if rest < 0 or (set(first), set(last)) == ({"0"}, {"9"}):
        return ["?" * len(first)]
    if first[0] == last[0]:
        return [first[0] + tail for tail in _number_globs(first[1:], last[1:])]
    between = [f"[{int(first[0]) + 1}-{int(last[0]) - 1}]" + "?" * rest] if int(last[0]) - int(first[0]) > 1 else []
    return [
        *(first[0] + tail for tail in _number_globs(first[1:], "9" * rest)),
        *between,
        *(last[0] + tail for tail in _number_globs("0" * rest, last[1:])),
    ]


@dataclass(frozen=True)
class TableState:
    loads: tuple[str, ...]
    base: tuple[str, ...] | None


class Warehouse:
    """Tables of one namespace under a storage root, in any number of stages."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = _check_name("namespace", namespace)
        self._own_loads: set[tuple[str, str]] = set()
        self._own_stages: set[str] = set()

    # -- names -------------------------------------------------------------
    def database(self, ref: str) -> str:
        return f"{_check_name('ref', ref)}__{self.namespace}"

    def qualified(self, ref: str, table: str) -> str:
        return f"`{self.database(ref)}`.`{_check_name('table', table)}`"

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{self.namespace}/{table}"

    # -- catalog -----------------------------------------------------------
    def has_ref(self, ref: str) -> bool:
        return self.spark.catalog.databaseExists(self.database(ref))

    def create_ref(self, ref: str = MAIN) -> None:
        """Create an empty ref (``main`` for a new warehouse); no-op if it exists.

        A ref's database records the storage root it belongs to, and a ref of the
        same name under another root is refused rather than shared.
        """
        db = self.database(ref)
        if self.spark.catalog.databaseExists(db):
            self._check_root(ref)
            return
        self.spark.sql(f"CREATE DATABASE `{db}` WITH DBPROPERTIES ('{_ROOT}' = '{self.root}')")

    def _check_root(self, ref: str) -> None:
        rows = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database(ref)}`").collect()
        props = " ".join(str(r[1]) for r in rows if str(r[0]).lower() == "properties")
        if f"({_ROOT},{self.root})" not in props:
            raise StageError(f"ref {ref!r} of namespace {self.namespace!r} belongs to another storage root")

    def refs(self) -> list[str]:
        """The refs (``main`` and open stages) of this namespace under this storage root."""
        suffix = f"__{self.namespace}"
        names = [d.name for d in self.spark.catalog.listDatabases() if d.name.endswith(suffix)]
        refs = [n[: -len(suffix)] for n in names]
        return sorted(r for r in refs if _NAME.match(r) and self._belongs(r))

    def _belongs(self, ref: str) -> bool:
        try:
            self._check_root(ref)
        except StageError:
            return False
        return True

    def tables(self, ref: str) -> list[str]:
        if not self.has_ref(ref):
            raise StageError(f"no ref {ref!r} in namespace {self.namespace!r}")
        return sorted(t.name for t in self.spark.catalog.listTables(self.database(ref)))

    def has_table(self, ref: str, table: str) -> bool:
        return self.has_ref(ref) and self.spark.catalog.tableExists(table, self.database(ref))

    def state(self, ref: str, table: str) -> TableState:
        if not self.has_table(ref, table):
            raise StageError(f"no table {table!r} in ref {ref!r}")
        props = {
            r["key"]: r["value"]
            for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(ref, table)}").collect()
        }
        loads = tuple(x for x in props.get(_LOADS, "").split(",") if x)
        base_text = props.get(_BASE)
        base = None if base_text in (None, "-") else tuple(x for x in base_text.split(",") if x)
        return TableState(loads, base)

    def _define(self, ref: str, table: str, loads: tuple[str, ...], base: tuple[str, ...] | None) -> None:
        if not loads:
            raise StageError(f"table {table!r} needs at least one load")
        base_text = "-" if base is None else ",".join(base)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(ref, table)} "
            f"TBLPROPERTIES ('{_LOADS}' = '{','.join(loads)}', '{_BASE}' = '{base_text}') "
            f"AS SELECT * FROM parquet.`{self._source(table, loads)}`"
        )

    def _source(self, table: str, loads: tuple[str, ...]) -> str:
        """One path pattern for all of ``loads``."""
        paths = [path for load in loads for path in _load_paths(load)]
        return f"{self.table_dir(table)}/" + (paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}")

    def _repoint(self, targets: Mapping[tuple[str, str], TableState]) -> None:
        """Give each ``(ref, table)`` its new state; if one fails, all get back what they had."""
        before: dict[tuple[str, str], TableState | None] = {}
        try:
            for (ref, table), new in targets.items():
                before[ref, table] = self.state(ref, table) if self.has_table(ref, table) else None
                self._define(ref, table, new.loads, new.base)
        except Exception:
            for (ref, table), old in reversed(before.items()):
                if old is None:
                    self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(ref, table)}")
                else:
                    self._define(ref, table, old.loads, old.base)
            raise

    # -- stages ------------------------------------------------------------
    def open_stage(self, ref: str, from_ref: str = MAIN) -> str:
        """Open ``ref`` from ``from_ref``'s current tables; writes in either stay apart."""
        if self.has_ref(ref):
            raise StageError(f"ref {ref!r} already exists")
        self._check_root(from_ref)
        sources = {t: self._present(t, self.state(from_ref, t).loads) for t in self.tables(from_ref)}
        self.create_ref(ref)
        self._own_stages.add(ref)
        for table, loads in sources.items():
            self._define(ref, table, loads, loads)
        return ref

    def drop_stage(self, ref: str) -> None:
        """Drop a stage that this object opened, with all its tables; their rows stay wherever else they show."""
        if ref not in self._own_stages:
            raise StageError(f"stage {ref!r} was not opened here and is left alone")
        for table in self.tables(ref):
            self.spark.sql(f"DROP VIEW {self.qualified(ref, table)}")
        self.spark.sql(f"DROP DATABASE `{self.database(ref)}`")
        self._own_stages.remove(ref)

    def _present(self, table: str, loads: tuple[str, ...]) -> tuple[str, ...]:
        """``loads`` with each open end of a folder of batches closed after the last batch that is in
        it now, so that what a stage sees stays as it was when streams go on."""
        found = []
        for load in loads:
            batches = Batches.read(load)
            if batches and batches.last is None:
                last = max(self._written(table, batches.folder), default=-1)
                load = str(batches._replace(last=max(last, batches.first - 1), streamed=True))
            found.append(load)
        return tuple(found)

    def _following(self, table: str, loads: tuple[str, ...]) -> list[str]:
        """The batches that streams will add to ``loads``, without those that are there now."""
        ends = [batches for batches in map(Batches.read, loads) if batches and batches.streamed and batches.last is None]
        return [str(b._replace(first=Batches.read(self._present(table, (str(b),))[0]).last + 1)) for b in ends]

    def _written(self, table: str, folder: str) -> list[int]:
        """Numbers of the batches that lie in ``folder`` with all their files."""
        files = self._files(f"{self.table_dir(table)}/{folder}/batch-*/part-*")
        return [int(status.getPath().getParent().getName().removeprefix("batch-")) for status in files]

    def _path(self, path: str):
        """``path`` and its file system."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _files(self, pattern: str):
        path, system = self._path(pattern)
        return system.globStatus(path)

    def _merged(self, table: str, current: tuple[str, ...], staged: TableState) -> tuple[str, ...] | None:
        """What a published table consists of: the staged loads, and batches streamed since the stage
        was opened. None if ``current`` changed in another way."""
        if staged.base is None or len(current) != len(staged.base):
            return None
        loads = list(staged.loads)
        for now, then in zip(current, staged.base):
            batches, seen = Batches.read(now), Batches.read(then)
            if not (batches and batches.last is None and batches.streamed):
                if self._present(table, (now,)) != (then,):
                    return None
            elif not seen or (batches.folder, batches.first) != (seen.folder, seen.first):
                return None
            elif then in loads:
                loads[loads.index(then)] = now
            else:
                loads.append(str(batches._replace(first=seen.last + 1)))
        return tuple(loads)

    def publish(self, ref: str, into: str = MAIN) -> list[str]:
        """Make ``ref``'s changed tables current in ``into``; returns the tables published.

        Refused with :class:`PublishConflict`, leaving ``into`` unchanged, when
        ``into`` changed any of those tables after ``ref`` was opened. Rows streamed into
        ``into`` since then are kept, and the stream goes on; no row that the stage replaced
        comes back. An error partway puts back every table and raises :class:`PublishFailed`;
        the same stage can then be published again.
        """
        changed = {}
        for table in self.tables(ref):
            st = self.state(ref, table)
            if st.loads != st.base:
                changed[table] = st
        merged = {}
        for table, st in changed.items():
            if self.has_table(into, table):
                merged[table] = self._merged(table, self.state(into, table).loads, st)
            else:
                merged[table] = st.loads if st.base is None else None
            if merged[table] is None:
                raise PublishConflict(
                    f"{into!r} changed table {table!r} after stage {ref!r} was opened; publish refused"
                )
        self.create_ref(into)
        bases = {t: self.state(into, t).base if self.has_table(into, t) else None for t in changed}
        targets = {(into, t): TableState(merged[t], bases[t]) for t in changed}
        # The stage goes on from what it published, with the streamed batches that it has seen.
        seen = {t: self._present(t, merged[t]) for t in changed}
        targets |= {(ref, t): TableState(seen[t], seen[t]) for t in changed}
        try:
            self._repoint(targets)
        except Exception as exc:
            raise PublishFailed(f"publishing {ref!r} into {into!r} failed, nothing published: {exc}") from exc
        return sorted(changed)

    # -- data --------------------------------------------------------------
    def _write_load(self, table: str, df: DataFrame, each: str | None = None) -> str:
        load_id = uuid.uuid4().hex
        folder = f"{self.table_dir(table)}/{load_id}"
        load = f"{load_id}/{_PARTS}" if each else load_id
        self._own_loads.add((table, load))
        if each:
            # Rows of one value come together, but a value with very many of them is split over tasks.
            part = F.sha2(F.coalesce(F.concat(F.lit("="), F.col(each).cast("string")), F.lit("")), 256)
            parts = df.withColumn("tessera_part", part).hint("rebalance", "tessera_part")
            parts.write.mode("errorifexists").partitionBy("tessera_part").parquet(folder)
        else:
            df.write.mode("errorifexists").parquet(folder)
        return load

    def replace(self, ref: str, table: str, df: DataFrame) -> None:
        """Store ``df`` as ``table`` in ``ref`` in place of its previous contents."""
        self.replace_all(ref, {table: df})

    def replace_all(self, ref: str, frames: Mapping[str, DataFrame], check: Callable[[], None] | None = None) -> None:
        """Store each frame as its table in ``ref``. All are written before the first table
        changes, so a failed write leaves every table as it was, and so does an error in ``check``,
        which is called in between. A stream that appends to the
        table goes on with what it writes from now on."""
        targets = {}
        for table in frames:
            _check_name("table", table)
        for table, df in frames.items():
            before = self.state(ref, table) if self.has_table(ref, table) else TableState((), None)
            following = self._following(table, before.loads)
            targets[ref, table] = TableState((self._write_load(table, df), *following), before.base)
        if check:
            check()
        self._repoint(targets)

    def rewrite(self, ref: str, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``change`` makes of the rows that ``table`` has now in their place, as one load.

        Batches that a stream adds meanwhile follow it. Stages that are open keep the earlier loads.
        """
        before = self.state(ref, table)
        seen = self._present(table, before.loads)
        following = [
            str(now._replace(first=Batches.read(then).last + 1))
            for now, then in zip(map(Batches.read, before.loads), seen)
            if now and now.streamed and now.last is None
        ]
        load = self._write_load(table, change(self.spark.read.parquet(self._source(table, seen))))
        if self.state(ref, table) != before:
            raise PublishConflict(f"{ref!r} changed table {table!r} while it was rewritten; nothing replaced")
        self._define(ref, table, (load, *following), before.base)

    def count_files(self, table: str, ref: str | None = None) -> int:
        """The data files that ``table`` consists of in ``ref``, or all that are stored for it."""
        if ref:
            return len(self._files(f"{self._source(table, self.state(ref, table).loads)}/part-*"))
        return sum(len(self._files(f"{self.table_dir(table)}/{depth}/part-*")) for depth in ("*", "*/*"))

    def reclaim(self, table: str) -> int:
        """Delete the loads of ``table`` that this object wrote and no ref reads any more; returns their number.

        Call it when no query still reads them. Loads of other runs and streamed batches stay.
        """
        read = set()
        for ref in self.refs():
            if self.has_table(ref, table):
                state = self.state(ref, table)
                read |= {*state.loads, *(state.base or ())}
        unread = [own for own in self._own_loads if own[0] == table and own[1] not in read]
        for own in unread:
            path, system = self._path(f"{self.table_dir(table)}/{own[1].removesuffix(f'/{_PARTS}')}")
            system.delete(path, True)
            self._own_loads.remove(own)
        return len(unread)

    def create_empty(self, ref: str, table: str, schema: T.StructType) -> None:
        """Create or replace ``table`` with ``schema`` and no rows."""
        self.replace(ref, table, self.spark.createDataFrame([], schema))

    def append(self, ref: str, table: str, df: DataFrame, each: str | None = None) -> None:
        """Add the rows of ``df`` to ``table`` in ``ref``; existing rows are kept.

        With ``each``, the rows of every value of that column are stored apart, in files of their own,
        as if each value had been appended alone. One job writes them all, however many there are.
        """
        st = self.state(ref, table)
        current = self.read(ref, table)
        if [f.name for f in df.schema.fields] != current.columns:
            raise StageError(f"columns {df.columns} do not match table {table!r} columns {current.columns}")
        rows = df.select(*[df[c].cast(current.schema[c].dataType).alias(c) for c in current.columns])
        if each and rows.isEmpty():
            return
        self._define(ref, table, st.loads + (self._write_load(table, rows, each),), st.base)

    def attach_batches(
        self, ref: str, table: str, folder: str, schema: T.StructType, replace: bool = False, streamed: bool = False
    ) -> str:
        """Add a folder of per-batch loads to ``table`` in ``ref`` (creating the table if needed).

        The folder holds one sub-folder per batch, each written with
        :meth:`write_batch`; the table reads its earlier loads plus every batch,
        however many there are, through one glob. An empty first batch gives the
        folder its schema before any data arrives. Used by streaming sinks and by
        loads that append landing files in slices. With ``replace``, a new folder takes the
        place of all earlier loads. With ``streamed``, batches go on for as long as a stream
        runs, and stages that are published keep those they haven't seen; a folder of which
        the table already has batches stays as it is. Returns the folder.
        """
        _check_name("table", table)
        location = f"{self.table_dir(table)}/{folder}"
        glob = str(Batches(folder, streamed=streamed))
        if self.has_table(ref, table):
            current = self.read(ref, table)
            if [f.name for f in schema.fields] != current.columns:
                raise StageError(f"columns {schema.fieldNames()} do not match table {table!r} columns {current.columns}")
            st = self.state(ref, table)
            earlier = () if replace else st.loads
            if folder in [b.folder for b in map(Batches.read, st.loads) if b and b.last is None]:
                return location
            loads, base = earlier + (glob,), st.base
        else:
            loads, base = (glob,), None
        # Not ``createDataFrame``, which would start a Python process for each of its empty parts.
        empty = self.spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        empty.write.mode("overwrite").parquet(f"{location}/start")
        self._define(ref, table, loads, base)
        return location

    def write_batch(self, location: str, batch_id: int, df: DataFrame) -> None:
        """Write one micro-batch's rows to its own sub-folder, replacing any earlier
        attempt of the same batch, so a replayed batch is stored exactly once."""
        df.write.mode("overwrite").parquet(f"{location}/batch-{batch_id:0{_BATCH_DIGITS}}")

    def read(self, ref: str, table: str) -> DataFrame:
        """The current rows of ``table`` in ``ref``."""
        if not self.has_table(ref, table):
            raise StageError(f"no table {table!r} in ref {ref!r}")
        return self.spark.table(self.qualified(ref, table))

    def sql(self, ref: str, text: str) -> DataFrame:
        """Run SQL with ``ref``'s tables resolvable by unqualified name.

        The text is analysed while ``ref`` is the current database, so the
        returned DataFrame keeps reading ``ref`` after the previous database is
        restored.
        """
        catalog = self.spark.catalog
        previous = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database(ref))
        try:
            return self.spark.sql(text)
        finally:
            catalog.setCurrentDatabase(previous)
