"""Warehouse storage for the seven raw tables, the marts and the load records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.functions.times import month_label, parse_feed_time
from heliospark.operators.frames import empty_frame
from heliospark.plans.loading import BY_RESPONSE, latest_versions
from heliospark.schemas import RawTable
from heliospark.sources.tables import read_table
from heliospark.storage.table_store import TableStore
from heliospark.storage.upserts import merge_into

MONTH_COLUMN = "month"


class Warehouse(TableStore):
    """A table store for the raw tables.

    Each raw row also records the `response_id` and `load_day` of the response that last wrote it.
    The tables are partitioned by the month of their `main_time` column.

    Args:
        root: The warehouse's root folder. It need not exist yet.
        seed_dir: A read-only folder of plain `raw_*.parquet` tables, each used as a fallback
            until the warehouse has written that table. If omitted, tables start empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self._seed_dir = seed_dir

    def raw(self, table: RawTable, months: Collection[str] | None = None) -> DataFrame:
        """Read a raw table with `response_id` and `load_day`, which are null for seed rows.

        Args:
            months: The partitions to read. Seed tables are unpartitioned and are read in full.
        """
        if table.name in self:
            return self.read(table.name, months).drop(MONTH_COLUMN)
        if self._seed_dir is None:
            seed = empty_frame(self.spark, table.schema)
        else:
            seed = read_table(self.spark, self._seed_dir, table)
        return seed.withColumns(
            {
                "response_id": F.lit(None).cast("bigint"),
                "load_day": F.lit(None).cast("date"),
            }
        )

    def merge(
        self, table: RawTable, updates: DataFrame, order: Sequence[str] = BY_RESPONSE
    ) -> None:
        """Upsert the latest version of each key into a raw table, without committing."""
        merge_into(
            self,
            table.name,
            _with_month(updates, table),
            key=table.key,
            partition_by=MONTH_COLUMN,
            settle=partial(latest_versions, table=table, order=order),
            seed=None if table.name in self else _with_month(self.raw(table), table),
        )


def _with_month(df: DataFrame, table: RawTable) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, month_label(parse_feed_time(table.main_time)))
