"""Stored layers: every derived table is written once for the inputs it has, and read from there.

A ``Model`` says which tables a table is derived from and how.  ``Layers`` keeps
the derived tables in a ``SnapshotStore``, each version marked with a state: a
digest of the states of its inputs, of the run date or timestamp if it depends on
them, and of this package's code.  A table whose state is stored already is read;
otherwise it is built from its stored inputs and written.  So a change in one
source table rebuilds the tables that depend on it and no other.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.constants import DEFAULT_AS_OF, DEFAULT_RUN_TS
from melodex.sources.store import SnapshotStore


# Tables that are written at the same time.
AT_ONCE = 6


@dataclass(frozen=True)
class Run:
    """The run date and run timestamp of a build."""

    as_of: _dt.date = DEFAULT_AS_OF
    run_ts: _dt.datetime = DEFAULT_RUN_TS


@dataclass(frozen=True)
class Model:
    """A derived table: the tables it reads, and the function of them and the run that gives its rows.

    ``uses`` names the fields of the run that the rows depend on, ``partition``
    the column whose values get a folder each.
    """

    inputs: tuple[str, ...]
    build: Callable[[Mapping[str, DataFrame], Run], DataFrame]
    uses: tuple[str, ...] = ()
    partition: str | None = None


@dataclass(frozen=True)
class Source:
    """A table that isn't derived here, and the state it is in; both are asked for only when needed."""

    read: Callable[[], DataFrame]
    state: Callable[[], str]


def digest(*parts: object) -> str:
    return hashlib.sha256("\x00".join(map(str, parts)).encode()).hexdigest()[:32]


@functools.cache
def code_state() -> str:
    """A digest of this package's modules, so that tables written by other code aren't taken for current."""
    def modules(folder) -> Iterable:
        for item in sorted(folder.iterdir(), key=lambda i: i.name):
            if item.is_file() and item.name.endswith(".py"):
                yield item
            elif item.is_dir() and item.name in ("functions", "operators", "plans", "sources"):
                yield from modules(item)
    return digest(*[m.read_text(encoding="utf-8") for m in modules(resources.files("melodex"))])


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of names, sizes and times of a table's files, listed by Spark without opening them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime").cast("string"),
                    F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return digest(*row)


def rows_state(df: DataFrame) -> str:
    """A digest of a table's rows, repeats counted, whatever their order."""
    cols = [F.col(f"`{c}`") for c in sorted(df.columns)]
    # a NULL leaves xxhash64 as it was, so the pattern of NULLs is hashed too
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in cols])
    h = F.xxhash64(nulls, *cols)
    row = df.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")),
                 F.sum(F.xxhash64(h, F.lit(1)).cast("decimal(20,0)"))).first()
    return digest(*row)


class Layers:
    """Derived tables over ``sources``, stored in ``store`` and rebuilt only where their state changed."""

    def __init__(self, store: SnapshotStore, models: Mapping[str, Model], sources: Mapping[str, Source],
                 run: Run = Run()):
        self.store, self.models, self.sources, self.run = store, models, sources, run
        self._states: dict[str, str] = {}

    def state(self, name: str) -> str:
        if name not in self._states:
            if name in self.models:
                model = self.models[name]
                self._states[name] = digest(name, code_state(), *[getattr(self.run, u) for u in model.uses],
                                            *[self.state(i) for i in model.inputs])
            else:
                self._states[name] = self.sources[name].state()
        return self._states[name]

    def stored(self, name: str) -> bool:
        """Whether the table is stored in its present state."""
        return self.store.version_of(name, self.state(name)) is not None

    def table(self, name: str) -> DataFrame:
        """A source, or the stored rows of a derived table, which is built first if need be."""
        if name not in self.models:
            return self.sources[name].read()
        version = self.store.version_of(name, self.state(name))
        if version is None:
            version = self._write(name)
        return self.store.read(name, version=version)

    def _write(self, name: str) -> int:
        model = self.models[name]
        rows = model.build({i: self.table(i) for i in model.inputs}, self.run)
        return self.store.write(name, rows, model.partition, state=self.state(name), may_empty=True)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The stored rows of several derived tables; those that aren't stored are built, with what they read."""
        names = list(names)
        needed = set(names).union(*[self._reads(n) for n in names])
        self.rebuild([n for n in self.models if n in needed and not self.stored(n)])
        return {n: self.table(n) for n in names}

    def rebuild(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Writes each table anew, stored or not, and returns the written rows.

        Tables that don't read each other are written at the same time, after those that they read.
        """
        left, written = list(names), {}
        while left:
            ready = [n for n in left if not self._reads(n) & set(left)]
            for name in {i for n in ready for i in self.models[n].inputs if i in self.models} - set(written):
                self.table(name)
            for name in ready:
                self.state(name)
            with ThreadPoolExecutor(min(len(ready), AT_ONCE)) as pool:
                versions = dict(zip(ready, pool.map(self._write, ready)))
            written |= {n: self.store.read(n, version=v) for n, v in versions.items()}
            left = [n for n in left if n not in written]
        return written

    def _reads(self, name: str) -> set[str]:
        """The derived tables that a table is built from, directly or through others."""
        direct = {i for i in self.models[name].inputs if i in self.models}
        return direct.union(*[self._reads(i) for i in direct])
