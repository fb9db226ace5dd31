"""Tables that grow by deliveries: split into parts by ranges of an id, and changed part by part.

A load writes new rows of a table as further pieces of the parts they belong to, or writes whole
parts anew. Nothing else of the table is read or written. The list of pieces that make up
each table is published with the load in one atomic step, so readers see all of a load or
nothing of it, and a load that stopped half-way is as if it had never begun.

A set of tables takes one load at a time. Replaced pieces stay on storage like the
older builds of a :class:`~deskpulse.sources.tablestore.TableStore`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.tablestore import TableStore, TableWriter

PART_IDS = 1_000_000  # ids in a part; a table keeps the value it was started with
SLICES = 4  # of a part, each of which one task joins and writes


def id_part(column: str) -> Column:
    """The part that an id belongs to; rows without an id are in part 0."""
    return F.coalesce(F.expr(f"`{column}` div {PART_IDS}"), F.lit(0)).cast("long")


def by_slice(rows: DataFrame, column: str) -> DataFrame:
    """Rows dealt over all shuffle partitions by slices of the parts of an id; ``_task`` is their place.

    Tables dealt like this are joined on ``_task`` and the id without another shuffle. As each part lies in a
    few tasks, the result needs none to be written either.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.expr(f"pmod(`{column}` div {max(1, PART_IDS // SLICES)}, {n})")
    return rows.withColumn("_task", F.coalesce(place, F.lit(0)).cast("int")).repartitionById(n, "_task")


def _write_as_dealt(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("part").parquet(path)


def _write_by_part(rows: DataFrame, path: str) -> None:
    # Rebalancing gathers each part in few files, and splits a part that is too large for one task.
    _write_as_dealt(rows.hint("rebalance", "part"), path)


class PartedTables:
    """The published tables of a set, and one load that changes them.

    ``schemas`` declares the columns of every table and ``ids`` the column whose ranges split it; a
    table without one is a single part. Reads see the changes that the same load has made so far.
    """

    def __init__(self, spark: SparkSession, root: str, table_set: str, schemas: Mapping[str, str], ids: Mapping[str, str]):
        self.spark, self.table_set, self.schemas, self.ids = spark, table_set, schemas, ids
        self.store = TableStore(spark, root)
        self.build = self.store.new_build_id()
        self._written = 0
        self.pieces: dict[str, dict[int, list[str]]] = {}
        if self.store.current_build(table_set) is not None:
            for row in self.store.read(table_set, "pieces").collect():  # one row a part and load
                self.pieces.setdefault(row["table_name"], {}).setdefault(row["part"], []).append(row["build"])

    def read(self, table: str, parts: Iterable[int] | None = None, new: bool | None = None) -> DataFrame:
        """Rows of a table: of all its parts or those named, and, if ``new`` is given, only those
        that this load wrote or only those it found."""
        known, schema = self.pieces.get(table, {}), self.schemas[table]
        wanted = known if parts is None else known.keys() & set(parts)
        paths = [f"{self.store.table_path(table, build)}/part={part}" for part in sorted(wanted) for build in known[part]
                 if new is None or new == build.startswith(self.build)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, table: str, rows: DataFrame, writer: TableWriter = _write_by_part) -> tuple[str, set[int]]:
        """Write rows as a new piece: its name and the parts it has."""
        self._written += 1
        piece = f"{self.build}-{self._written}"
        columns = self.spark.createDataFrame([], self.schemas[table]).columns
        part = id_part(self.ids[table]) if table in self.ids else F.lit(0)
        path = self.store.write_table(piece, table, rows.select(*columns, part.alias("part")), writer)
        return piece, {int(name.removeprefix("part=")) for name in self.store.folders(path) if name.startswith("part=")}

    def append(self, table: str, rows: DataFrame) -> set[int]:
        """Add rows to a table; returns the parts that got any."""
        piece, touched = self._write(table, rows)
        for part in touched:
            self.pieces.setdefault(table, {}).setdefault(part, []).append(piece)
        return touched

    def replace(self, table: str, rows: DataFrame, parts: Iterable[int], dealt: bool = False) -> None:
        """Write ``parts`` of a table anew; those without rows become empty. ``dealt`` rows come from :func:`by_slice`."""
        piece, written = self._write(table, rows, _write_as_dealt if dealt else _write_by_part)
        known = self.pieces.setdefault(table, {})
        for part in parts:
            known.pop(part, None)
        known.update({part: [piece] for part in written})

    def publish(self) -> None:
        """Make all changes of this load visible at once."""
        rows = [(table, part, build) for table, parts in self.pieces.items() for part, builds in parts.items() for build in builds]
        listed = self.spark.createDataFrame(rows, "table_name string, part long, build string")
        self.store.write_table(self.build, "pieces", listed)
        self.store.publish(self.table_set, self.build, ["pieces"])

    def compact(self, most_pieces: int = 32) -> None:
        """As a load of its own, write every part that has more than ``most_pieces`` as one piece."""
        crowded = {table: [part for part, builds in parts.items() if len(builds) > most_pieces] for table, parts in self.pieces.items()}
        for table, parts in crowded.items():
            if parts:
                self.replace(table, self.read(table, parts), parts)
        if any(crowded.values()):
            self.publish()
