"""An object-centric event log stored as relational tables (OCEL 2.0 relational form).

A log database holds the core tables ``event``, ``object``, ``event_object``,
``object_object``, ``event_map_type`` and ``object_map_type``, plus one detail
table per mapped type: ``event_<suffix>`` and ``object_<suffix>``.  The same
structure comes from a folder of Parquet tables (optionally with a name prefix)
or from a SQLite file read by :mod:`docweave.sources.sqlite`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CORE_TABLES = ("event", "object", "event_object", "object_object", "event_map_type", "object_map_type")
# Tables whose presence marks a database as an event log.
REQUIRED_FOR_LOG = ("event", "object", "event_object", "event_map_type", "object_map_type")


@dataclass
class LogDatabase:
    """Named tables of one event log; names carry no prefix (``event``, ``object_order``).

    Tables are given as DataFrames, or as Parquet paths opened on first use, so a
    job only lists and reads the tables it touches.
    """

    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    spark: SparkSession | None = None
    _type_maps: dict[str, list[tuple[str, str]]] = field(default_factory=dict, repr=False)

    def names(self) -> set[str]:
        return set(self.tables) | set(self.paths)

    def get(self, name: str) -> DataFrame | None:
        if name not in self.tables and name in self.paths:
            self.tables[name] = self.spark.read.parquet(self.paths[name])
        return self.tables.get(name)

    def is_log(self) -> bool:
        return all(name in self.names() for name in REQUIRED_FOR_LOG)

    def type_map(self, kind: str) -> list[tuple[str, str]]:
        """``(ocel_type, ocel_type_map)`` pairs of one kind, collected (schema-sized)."""
        if kind not in self._type_maps:
            self._type_maps[kind] = self._collect_type_map(kind)
        return self._type_maps[kind]

    def _collect_type_map(self, kind: str) -> list[tuple[str, str]]:
        table = self.get(f"{kind}_map_type")
        if table is None:
            return []
        rows = table.select("ocel_type", "ocel_type_map").distinct().collect()
        return [(r["ocel_type"], r["ocel_type_map"]) for r in rows]

    def detail_tables(self, kind: str) -> dict[str, DataFrame]:
        """Per-type tables of one kind that exist for the suffixes of its type map."""
        suffixes = sorted({suffix for _, suffix in self.type_map(kind) if suffix is not None})
        return {s: self.get(f"{kind}_{s}") for s in suffixes if f"{kind}_{s}" in self.names()}


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_parquet_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<name>.parquet`` entries directly inside a folder (any file system)."""
    fs, path = _hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def read_log_folder(spark: SparkSession, folder: str, prefix: str = "log_") -> LogDatabase:
    """Every ``<prefix><name>.parquet`` table of a folder as one log database (opened lazily)."""
    paths = {
        name[len(prefix):]: f"{folder}/{name}.parquet"
        for name in list_parquet_tables(spark, folder)
        if name.startswith(prefix)
    }
    return LogDatabase(paths=paths, spark=spark)
