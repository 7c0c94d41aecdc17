"""Warehouse storage: three layers of catalog tables under one shared folder.

Each layer (staging, core, mart) is a Spark catalog database located under the
warehouse folder. A published table is a view named for the table over a
versioned physical table (``<table>__v<n>_<random>``):

- ``replace`` writes a new version completely, then repoints the view in one
  catalog operation. A failed write leaves the view on the previous version,
  so readers never see a half-built table; the schema may change.
- ``append`` inserts into the current version, matching columns by name.
- ``append_batch`` adds a stream's micro-batch exactly once. Its rows are written to
  a folder of their own, which then becomes a partition (stream, batch) of a second
  table that the view reads too. The catalog's list of partitions is the record of
  committed batches: a batch that is replayed after a stop is found there and left
  alone, and what a stopped attempt wrote is never read.
- ``reload`` empties a table but keeps its definition: the new version has
  the old columns and types, filled from the source by name.

Marts are stored bucketed on their distribution key, so later joins and
aggregations on that key read them without an exchange.

After a swap the previous version is dropped when this warehouse object wrote
it; a query that started reading it before the swap may then fail. Pass
``keep_previous=True`` to keep old versions for long-running readers; ``forget``
drops them once they are no longer needed. Versions written by earlier runs are
never dropped here; ``superseded`` lists them for whoever keeps the catalog tidy.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.session import new_work_dir

LAYERS = ("staging", "core", "mart")
#: Files of a table that is stored by a key, unless the caller says otherwise.
DEFAULT_BUCKETS = 32
#: Facts are rewritten whole by many jobs, so they are stored small.
COMPRESSION = "zstd"


def batches_of(physical: str) -> str:
    """The table that holds the micro-batches appended to a version."""
    return f"{physical}_batches"


class SchemaMismatch(ValueError):
    """A source column has no column of the same name in the target table."""


def align_by_name(df: DataFrame, target: StructType) -> DataFrame:
    """Reorder and cast ``df``'s columns to the target schema by column name.

    Target columns absent from ``df`` become NULL; a ``df`` column absent from
    the target raises ``SchemaMismatch`` before anything is written.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_names = {f.name.lower() for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in target_names]
    if extra:
        raise SchemaMismatch(f"source columns missing in target: {', '.join(extra)}")
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Warehouse:
    """The staging, core and mart layers of one warehouse."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = "campus", keep_previous: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix
        self.keep_previous = keep_previous
        self._made_here: set[str] = set()
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                      f"LOCATION '{self.location}/{layer}'")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in a fresh folder under the checkpoint root."""
        return cls(spark, new_work_dir(spark, purpose), prefix=f"cf_{uuid.uuid4().hex[:10]}")

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()

    def _versions(self, layer: str, table: str) -> list[int]:
        pattern = re.compile(rf"^{re.escape(table)}__v(\d+)_[0-9a-f]+$")
        rows = self.spark.sql(f"SHOW TABLES IN `{self.database(layer)}` LIKE '{table}__v*'").collect()
        return sorted(int(m.group(1)) for m in (pattern.match(r.tableName) for r in rows) if m)

    def current_version(self, layer: str, table: str) -> str:
        """The physical table the published view reads."""
        text = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(layer, table)}").first()[0]
        found = re.findall(rf"{re.escape(table)}__v\d+_[0-9a-f]+", text)
        if not found:
            raise RuntimeError(f"{layer}.{table} is not a published warehouse table")
        return found[-1]

    def superseded(self, layer: str, table: str) -> list[str]:
        """Physical tables of versions that the published view no longer reads, oldest first."""
        current = self.current_version(layer, table)
        rows = self.spark.sql(f"SHOW TABLES IN `{self.database(layer)}` LIKE '{table}__v*'").collect()
        pattern = re.compile(rf"^{re.escape(table)}__v(\d+)_[0-9a-f]+$")
        old = [(int(m[1]), m[0]) for m in (pattern.match(r.tableName) for r in rows) if m and m[0] != current]
        return [name for _, name in sorted(old)]

    def replace(self, layer: str, table: str, df: DataFrame, distribute_by: str | None = None,
                buckets: int | None = None) -> str:
        """Publish ``df`` as the new content of ``table``, all or nothing."""
        versions = self._versions(layer, table)
        previous = self.current_version(layer, table) if self.exists(layer, table) else None
        # The random end keeps clear of folders that a killed write left without a catalog entry.
        physical = f"{table}__v{(versions[-1] if versions else 0) + 1}_{uuid.uuid4().hex[:8]}"
        target = self.qualified(layer, physical)
        if distribute_by:
            n = buckets or DEFAULT_BUCKETS
            (df.repartition(n, distribute_by).write.format("parquet").option("compression", COMPRESSION)
             .mode("errorifexists").bucketBy(n, distribute_by).saveAsTable(target))
        else:
            df.write.format("parquet").option("compression", COMPRESSION).mode("errorifexists").saveAsTable(target)
        self._made_here.add(f"{layer}.{physical}")
        if previous and (last := self._last_batches(layer, previous)):
            # The new version holds the rows of all batches so far; the streams' places stay known.
            self._create_batches(layer, physical)
            for stream, batch in last.items():
                self._add_batch(layer, physical, stream, batch, self.spark.table(target).limit(0))
        self._publish(layer, table, physical)
        if not self.keep_previous:
            self._drop_own(layer, previous)
        return physical

    def _publish(self, layer: str, table: str, physical: str) -> None:
        """Point the table's view at a version and, if it has any, its streamed batches."""
        columns = ", ".join(f"`{c}`" for c in self.spark.table(self.qualified(layer, physical)).columns)
        rows = f"SELECT {columns} FROM {self.qualified(layer, physical)}"
        if self.exists(layer, batches_of(physical)):
            rows = f"SELECT {columns} FROM {self.qualified(layer, batches_of(physical))} UNION ALL {rows}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, table)} AS {rows}")

    def _drop_own(self, layer: str, physical: str | None) -> None:
        """Drop a version and its batches if this object wrote them."""
        for name in (physical, batches_of(physical)) if physical else ():
            if f"{layer}.{name}" in self._made_here:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
                self._made_here.discard(f"{layer}.{name}")

    def forget(self, layer: str, table: str) -> list[str]:
        """Drop every superseded version that this object wrote; returns those left, which earlier runs wrote."""
        for physical in self.superseded(layer, table):
            self._drop_own(layer, physical)
        return self.superseded(layer, table)

    def _create_batches(self, layer: str, physical: str) -> None:
        fields = self.spark.table(self.qualified(layer, physical)).schema.fields
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"CREATE TABLE {self.qualified(layer, batches_of(physical))} ({columns}, `_stream` STRING, `_batch` BIGINT) "
                       "USING parquet PARTITIONED BY (`_stream`, `_batch`)")
        self._made_here.add(f"{layer}.{batches_of(physical)}")

    def _last_batches(self, layer: str, physical: str) -> dict[str, int]:
        """The last committed batch of each stream that wrote to a version."""
        if not self.exists(layer, batches_of(physical)):
            return {}
        last: dict[str, int] = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, batches_of(physical))}").collect():
            stream, batch = (part.split("=", 1)[1] for part in row[0].split("/"))
            last[stream] = max(int(batch), last.get(stream, -1))
        return last

    def _add_batch(self, layer: str, physical: str, stream: str, batch: int, rows: DataFrame) -> None:
        folder = f"{self.location}/{layer}/{batches_of(physical)}/{uuid.uuid4().hex}"
        rows.write.option("compression", COMPRESSION).parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, batches_of(physical))} ADD PARTITION "
                       f"(`_stream`='{stream}', `_batch`={batch}) LOCATION '{folder}'")

    def append_batch(self, layer: str, table: str, rows: DataFrame, stream: str, batch: int) -> bool:
        """Append a stream's micro-batch, matching columns by name, unless it is there already.

        ``stream`` names the stream (letters, digits, ``_`` and ``-``); its batches come in ascending
        order, one at a time. Returns whether the batch was new.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", stream):
            raise ValueError(f"not a name for a stream: {stream!r}")
        physical = self.current_version(layer, table)
        if not self.exists(layer, batches_of(physical)):
            self._create_batches(layer, physical)
            self._publish(layer, table, physical)
        if batch <= self._last_batches(layer, physical).get(stream, -1):
            return False
        self._add_batch(layer, physical, stream, batch, align_by_name(rows, self.spark.table(self.qualified(layer, physical)).schema))
        return True

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Insert rows into ``table``, matching columns by name; creates it when missing."""
        if not self.exists(layer, table):
            self.replace(layer, table, df)
            return
        physical = self.qualified(layer, self.current_version(layer, table))
        aligned = align_by_name(df, self.spark.table(physical).schema)
        aligned.write.insertInto(physical)

    def reload(self, layer: str, table: str, df: DataFrame) -> None:
        """Empty ``table`` keeping its definition, then load ``df`` into it by name.

        A missing table is created with ``df``'s schema. The swap is atomic, so
        a failed reload leaves the previous content readable, and rerunning it
        any number of times gives the same table.
        """
        if self.exists(layer, table):
            df = align_by_name(df, self.read(layer, table).schema)
        self.replace(layer, table, df)
