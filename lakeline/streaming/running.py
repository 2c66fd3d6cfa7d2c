"""A small table of results that every batch of a stream is merged into."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.sinks.tables import write_table


@dataclass(frozen=True)
class RunningTable:
    """Results so far, kept by one stream.

    ``merge`` takes the results so far together with those of a batch and returns one table of the
    same columns.  If it does not depend on row order, neither the order of arrival nor the
    number of batches matters.

    Two tables take turns: a batch reads ``<name>_0`` and writes ``<name>_1``, the next one the
    other way round, and ``<name>_batches`` lists the batches whose results are complete.  So a
    batch that fails midway finds its input unchanged when it comes again, and one that is complete
    is not counted twice.  Each batch writes all results anew, so keep them small against the input.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, results: DataFrame, batch: int) -> None:
        """Merge in the ``results`` of one batch; batches are numbered as the stream does."""
        spark = results.sparkSession
        if not spark.catalog.tableExists(f"{self.name}_batches"):
            for half in (0, 1):
                write_table(results.limit(0), f"{self.name}_{half}", mode="ignore")
            write_table(spark.createDataFrame([], "batch bigint"), f"{self.name}_batches", mode="ignore")
        last = self._last_batch(spark)
        if last is not None and batch < last:
            raise ValueError(f"{self.name} holds batch {last}, so batch {batch} comes from another checkpoint")
        if batch != last:
            merged = results if last is None else self.read(spark).unionByName(results)
            self.merge(merged).select(*results.columns).write.insertInto(f"{self.name}_{batch % 2}", overwrite=True)
            spark.range(batch, batch + 1, numPartitions=1).write.insertInto(f"{self.name}_batches")

    def read(self, spark: SparkSession) -> DataFrame:
        """The results of all complete batches."""
        name = f"{self.name}_{(self._last_batch(spark) or 0) % 2}"
        spark.catalog.refreshTable(name)
        return spark.read.table(name)

    def _last_batch(self, spark: SparkSession) -> int | None:
        spark.catalog.refreshTable(f"{self.name}_batches")
        return spark.read.table(f"{self.name}_batches").agg(F.max("batch")).first()[0]
