"""A property store kept as tables of files, one load at a time.

Layout under ``root``::

    properties/attempt=<a>/batch=<id>/     properties, by the batch that first has them
    transactions/attempt=<a>/batch=<id>/   every sale the batch loaded
    uses/attempt=<a>/batch=<id>/           address keys of a monthly batch, with their latest place
    counters/attempt=<a>/batch=<id>/       last_seq of every outward code
    commits/                               which attempt holds each batch

Every load writes its tables to folders of its own and then commits with one
small file that names the attempt and its batches.  Readers follow the newest
record of each table and batch, so a load that stopped half-way is never seen,
a reload replaces all of a batch's earlier output at once, and a batch without
rows counts as loaded too.  Nothing is overwritten or deleted.

The uses tell which properties a month still needs.  So a month can be
replaced or withdrawn long after later ones were loaded: the properties that
monthly loads created are settled anew, all other tables stay.  Counters never
go back, and no number is given twice.

An optional base state (properties, transactions, counters from an earlier
system) sits below all batches and is read in place, until ``copy_to`` writes
it and all batches into one snapshot.  The tables can use any of Spark's file
formats; the commit records are Parquet.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landbook import schema as S

# Batch id of a full historical load; sorts before every yyyy-MM batch.
HISTORY_BATCH = "0000-00"
# Commit record of a snapshot, which holds the base state too.
SNAPSHOT = "snapshot"

_TABLES = {
    "properties": S.PROPERTIES,
    "transactions": S.TRANSACTIONS,
    "counters": S.COUNTERS,
    "uses": S.USES,
}

# One record for each batch: a null table means all of them, a null attempt that the batch has left the
# table.  What a batch was built on are the batches whose ``loaded`` is smaller.
_COMMITS = StructType([
    StructField("batch", StringType()), StructField("attempt", StringType()), StructField("version", LongType()),
    StructField("table", StringType()), StructField("loaded", LongType()),
])


def _with_batch(schema: StructType, *more: str) -> StructType:
    return StructType(schema.fields + [StructField(c, StringType(), True) for c in ("batch", *more)])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass
class PropertyStore:
    spark: SparkSession
    root: str
    base_properties: DataFrame | None = None
    base_transactions: DataFrame | None = None
    base_counters: DataFrame | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    _log: dict[str, dict[str, Row]] | None = field(default=None, init=False, repr=False)

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # -- commit log -------------------------------------------------------

    def _commits(self) -> dict[str, dict[str, Row]]:
        """The newest record of every table and batch.

        There are a few records per load and batch (a month, or the history),
        so collecting them is bounded by time, not by data volume.  They are
        kept until this store commits again (the store has a single writer).
        """
        if self._log is None:
            path, log = self._path("commits"), {table: {} for table in _TABLES}
            if path_exists(self.spark, path):
                for r in self.spark.read.schema(_COMMITS).parquet(path).orderBy("version").collect():
                    for table in [r["table"]] if r["table"] else _TABLES:
                        log[table][r["batch"]] = r
            self._log = {t: {b: r for b, r in records.items() if r["attempt"]} for t, records in log.items()}
        return self._log

    def committed_batches(self, table: str = "transactions") -> list[str]:
        """Ids of the batches that ``table`` holds, ascending."""
        return sorted(b for b in self._commits()[table] if b != SNAPSHOT)

    def _places(self) -> dict[str, tuple[int, str]]:
        """Where every batch stands in the order of loading."""
        return {b: (r["loaded"], b) for b, r in self._commits()["transactions"].items()}

    def loaded_since(self, batches: Iterable[str]) -> list[str]:
        """The first loaded of ``batches`` and all batches loaded after it, which may build on it."""
        places = self._places()
        known = [places[b] for b in batches if b in places]
        return [b for b in self.committed_batches() if known and places[b] >= min(known)]

    def commit(
        self,
        attempt: str,
        batches: Iterable[str] = (),
        settled: Iterable[str] = (),
        withdrawn: Iterable[str] = (),
        places: dict[str, tuple[int, str]] | None = None,
    ) -> None:
        """Make ``attempt`` the one that holds ``batches``, all at once with the other changes.

        Of the ``settled`` batches it holds the properties alone; ``withdrawn``
        ones leave every table but the counters.  ``places`` keeps an earlier
        order of loading.
        """
        version = 1 + max((r["version"] for log in self._commits().values() for r in log.values()), default=0)
        rows = [(b, attempt, version, None, (places or {}).get(b, (version,))[0]) for b in batches]
        rows += [(b, attempt, version, "properties", version) for b in settled]
        rows += [(b, None, version, t, version) for b in withdrawn for t in _TABLES if t != "counters"]
        records = self.spark.createDataFrame(rows, _COMMITS)
        self._log = None
        records.coalesce(1).write.mode("append").parquet(self._path("commits"))

    # -- tables -------------------------------------------------------------

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, attempt: str, table: str, df: DataFrame) -> None:
        """Write a table of an attempt, with its rows' ``batch``."""
        cols = [f.name for f in _TABLES[table].fields]
        writer = df.select(*cols, "batch").write.partitionBy("batch").format(self.format).options(**self.options)
        writer.save(f"{self._path(table)}/attempt={attempt}")

    def committed_output(self, table: str, batches: list[str] | None = None) -> DataFrame:
        """Rows of committed batches (all, or ``batches``), base not included."""
        held: dict[str, list[str]] = {}
        for batch in self.committed_batches(table) if batches is None else batches:
            held.setdefault(self._commits()[table][batch]["attempt"], []).append(batch)
        schema = _with_batch(_TABLES[table])
        if not held or not path_exists(self.spark, self._path(table)):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(_with_batch(_TABLES[table], "attempt")).format(self.format)
        rows = reader.options(**self.options).load(self._path(table))
        wanted = [(F.col("attempt") == a) & F.col("batch").isin(of) for a, of in held.items()]
        return rows.where(reduce(operator.or_, wanted)).select(*schema.names)

    def properties(self, batches: list[str] | None = None) -> DataFrame:
        """Base properties and those of committed batches (all, or ``batches``)."""
        return self._state("properties", self.base_properties, batches)

    def transactions(self, batches: list[str] | None = None) -> DataFrame:
        return self._state("transactions", self.base_transactions, batches)

    def counters(self, batches: list[str] | None = None) -> DataFrame:
        """The highest number of every outward code, by the base and committed batches."""
        rows = self._state("counters", self.base_counters, batches)
        return rows.groupBy("outcode").agg(F.max("last_seq").alias("last_seq"))

    def _state(self, table: str, base: DataFrame | None, batches: list[str] | None) -> DataFrame:
        own = self.committed_output(table, batches).drop("batch")
        if base is None or SNAPSHOT in self._commits()[table]:
            return own
        return base.select(*own.columns).unionByName(own)

    # -- snapshots ------------------------------------------------------------

    def rows(self, table: str) -> DataFrame:
        """All rows of ``table`` with their batch, the base state counting as history."""
        rows = self.committed_output(table)
        base = {
            "properties": self.base_properties,
            "transactions": self.base_transactions,
            "counters": self.base_counters,
        }.get(table)
        if base is not None and SNAPSHOT not in self._commits()[table]:
            rows = rows.unionByName(base.withColumn("batch", F.lit(HISTORY_BATCH)).select(*rows.columns))
        # numbers that withdrawn batches issued stay taken
        gone = [b for b in self.committed_batches(table) if b not in self.committed_batches()]
        return rows.withColumn("batch", F.when(F.col("batch").isin(gone), HISTORY_BATCH).otherwise(F.col("batch")))

    def copy_to(self, target: PropertyStore, changed: dict[str, DataFrame] | None = None) -> None:
        """Write all this store holds into one snapshot of ``target``, which may be this store.

        Rows keep their batch, and the base state joins the history, so later
        loads go on as before.  What ``target`` held stays readable until the
        snapshot is committed, and is then replaced.  Tables in ``changed``
        take the place of this store's own.
        """
        attempt = target.new_attempt()
        for table in _TABLES:
            rows = (changed or {}).get(table)
            # few files for each batch; a large batch is still split over many tasks
            target.write(attempt, table, (self.rows(table) if rows is None else rows).hint("rebalance", "batch"))
        held = {*self.committed_batches(), *target.committed_batches(), HISTORY_BATCH, SNAPSHOT}
        target.commit(attempt, sorted(held), places={HISTORY_BATCH: (0, HISTORY_BATCH), **self._places()})
