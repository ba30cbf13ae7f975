"""A table kept current from a stream of keyed updates, merged on read.

Rewriting the whole table for each micro-batch would cost the table's size per batch.
Instead each batch goes to its own folder of an update log (a replayed batch adds an
attempt with the same rows beside it), and the table's current state joins the last
folded version with the log batches after it. ``fold`` writes that state as a new table
version, once per run rather than once per batch. A version's name tells which batches it
holds, so no batch is joined twice or left out, wherever a run was cut off.

Only log attempts holding Spark's ``_SUCCESS`` marker are read, so a batch
whose write was cut off is invisible until its replay completes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.sources.storage import BatchFolders, TableStore

BATCH = "batch"  # the batch column BatchFolders adds


class KeyedUpdates:
    """Table ``table`` of ``store`` with one row per ``keys``, fed by a stream.

    ``merge`` names the aggregate that joins a column's logged values, such as their sum. Without
    it the newest value of a key replaces the earlier ones.
    """

    def __init__(self, store: TableStore, table: str, keys: list[str], merge: dict[str, Callable[[str], Column]] | None = None):
        self.store = store
        self.table = table
        self.keys = keys
        self.merge = merge
        self.log = BatchFolders(store.spark, store.path(f"{table}_log"))

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: write the batch's updates as log batch ``batch_id``."""
        self.log.write(batch, batch_id)

    def _pending(self) -> list[int]:
        return [b for b, _ in self.log.committed(self.store.upto(self.table))]

    def current(self) -> DataFrame:
        """The value of every key."""
        pending = self._pending()
        base = self.store.read(self.table) if self.store.exists(self.table) else None
        if not pending:
            if base is None:
                raise FileNotFoundError(f"{self.table} has neither a folded version nor logged batches")
            return base
        log = self.log.read(after=self.store.upto(self.table))
        columns = [c for c in log.columns if c != BATCH]
        values = [c for c in columns if c not in self.keys]
        rows = log
        if base is not None:
            rows = base.withColumn(BATCH, F.lit(-1).cast(log.schema[BATCH].dataType)).unionByName(log)
        if self.merge is not None:
            return rows.groupBy(*self.keys).agg(*[joined(c).alias(c) for c, joined in self.merge.items()])
        # The row of the highest batch wins; the folded version counts as batch -1.
        newest = F.max(F.struct(BATCH, *values)).alias("_newest")
        return (rows.groupBy(*self.keys).agg(newest)
                .select(*[F.col(c) if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in columns]))

    def fold(self) -> DataFrame:
        """Write the current state as a new table version and return it."""
        pending = self._pending()
        if not pending:
            return self.store.read(self.table)
        return self.store.write(self.table, self.current(), upto=pending[-1])
