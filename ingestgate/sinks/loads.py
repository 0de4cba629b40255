"""Tables made of loads, and one list that says which loads are current.

A load is what one micro-batch or one maintenance run wrote: a folder ``load_id=<name>`` in each table that got
rows.  Readers take the loads of the newest list, and every change writes a new list in one step.  So all tables
change together, a load that isn't listed doesn't count, and loads can be joined or rewritten while a stream goes on.
Folders of replaced loads stay for readers that still use them; ``replaced`` names them for a clean-up by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load_id"
LISTS = "_current"
# Lists that a writer leaves behind its newest one, for readers that have just looked.
KEPT_LISTS = 20
# The lists that this process has written, by folder; no others are ever removed.
_own_lists: dict[str, list[int]] = {}


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write one load of a Parquet table, in place of what an earlier attempt left under its name."""
    df.write.mode("overwrite").parquet(f"{path}/{LOAD}={load_id}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table with its load column, or None when nothing was ever written; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load_id_for(name: str, batch_id: int) -> str:
    """Load id of a micro-batch: the pipeline's name (unique per checkpoint) and the batch number."""
    return f"{name}-{batch_id:012d}"


@dataclass
class Current:
    """One list: which tables each load has rows in, the columns that its events were written with, and the last batch of each pipeline."""

    version: int = 0
    loads: dict[str, dict] = field(default_factory=dict)
    last_batch: dict[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)


class LoadedTables:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *parts)))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def current(self) -> Current:
        files, folder = self._files(), self._path(LISTS)
        if not files.exists(folder):
            return Current()
        versions = [name for s in files.listStatus(folder) if (name := s.getPath().getName()).isdigit()]
        if not versions:
            return Current()
        source = files.open(self._path(LISTS, max(versions)))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return Current(**json.loads(text))

    def change(self, update: Callable[[Current], bool]) -> bool:
        """Replace the list by what ``update`` makes of it, unless that returns False; tried again when another writer was faster."""
        while True:
            state = self.current()
            if not update(state):
                return False
            state.version += 1
            if self._publish(state):
                return True

    def _publish(self, state: Current) -> bool:
        """Write a list under its number; False if there is one already."""
        jvm, files = self.spark._jvm, self._files()
        draft, final = (files.makeQualified(self._path(LISTS, name)) for name in (f".{uuid.uuid4().hex}", f"{state.version:012d}"))
        out = files.create(draft, False)
        try:
            out.write(bytearray(json.dumps(vars(state)).encode()))
        finally:
            out.close()
        # Unlike a plain rename, this one never replaces a file.
        options = self.spark._sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self.spark._jsc.hadoopConfiguration()).rename(draft, final, options)
        except Py4JJavaError as fault:
            files.delete(draft, False)
            if "FileAlreadyExistsException" in str(fault.java_exception):
                return False
            raise
        own = _own_lists.setdefault(self.folder, [])
        own.append(state.version)
        while len(own) > KEPT_LISTS:
            files.delete(self._path(LISTS, f"{own.pop(0):012d}"), False)
        return True

    def tables_of(self, load_id: str, tables: Iterable[str]) -> list[str]:
        """Those of the tables in which the load has rows."""
        files = self._files()
        return [t for t in tables if files.exists(self._path(t, f"{LOAD}={load_id}"))]

    def read(self, table: str, schema, loads: Iterable[str] | None = None) -> DataFrame:
        """A table's current rows, or those of some loads, with the load column last; columns that a load lacks are NULL."""
        listed = self.current().loads
        chosen = [name for name in (listed if loads is None else loads) if table in listed[name]["tables"]]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{table}")
        if not chosen:
            return self.spark.createDataFrame([], schema).withColumn(LOAD, F.lit(None).cast("string"))
        rows = reader.parquet(*(f"{self.folder}/{table}/{LOAD}={name}" for name in chosen))
        return rows.withColumn(LOAD, F.col(LOAD).cast("string"))

    def replace(self, old: Iterable[str], new: str, tables: Iterable[str], columns: list[str]) -> bool:
        """List one load instead of others; False, and no change, if one of those isn't current any more."""
        old = list(old)

        def update(state: Current) -> bool:
            if not all(name in state.loads for name in old):
                return False
            for name in old:
                del state.loads[name]
            state.loads[new] = {"tables": self.tables_of(new, tables), "columns": columns}
            state.replaced = old
            return True

        return self.change(update)
