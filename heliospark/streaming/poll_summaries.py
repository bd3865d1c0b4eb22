"""Incremental aggregates of live Kp polls that stay exact with arbitrarily late data.

A watermark would drop late polls, and without one Spark's state store would grow unbounded. State
is instead kept in two tables that are committed atomically: the processed poll IDs and mergeable
summary rows. Both are partitioned by observation day, and each batch reads and rewrites only the
affected partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliospark.concurrency import run_concurrently
from heliospark.functions.kp import KP_PERIOD, STORM_KP, aurora_chance
from heliospark.functions.times import utc_date, period_start
from heliospark.operators.frames import distinct_values, union_by_name
from heliospark.operators.sessions import merge_intervals
from heliospark.plans.live import filter_usable_polls
from heliospark.storage.scratch import materialized
from heliospark.storage.table_store import TableStore
from heliospark.streaming.batches import for_each_batch, start

EPISODE_GAP = timedelta(minutes=30)

_DAY_COLUMN = "day"


@dataclass(frozen=True)
class PollSummary:
    """The definition of a summary table aggregated from polls.

    Attributes:
        table: The name of the table.
        of_polls: Converts each poll to its own summary row.
        merge: Aggregates summary rows that belong to the same group.
        time: The timestamp column that determines a summary row's day partition.
        lowest_kp: Polls below this Kp are excluded.
        spans_days: Whether a row can also cover days before its partition day.
    """

    table: str
    of_polls: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    time: str
    lowest_kp: float = 0
    spans_days: bool = False

    def read(self, store: TableStore) -> DataFrame:
        """Read the summary table without its partition column."""
        return store.read(self.table).drop(_DAY_COLUMN)


def maintain_summary(
    polls: DataFrame, summary: PollSummary, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of polls into a summary table, counting every `poll_id` once."""

    def process_batch(batch: DataFrame) -> None:
        merge_polls_into_summary(
            batch, summary, TableStore(batch.sparkSession, output_dir)
        )

    return start(for_each_batch(polls, process_batch), output_dir, summary.table, every)


def merge_polls_into_summary(
    polls: DataFrame, summary: PollSummary, store: TableStore
) -> None:
    """Merge unprocessed polls into a summary table and commit."""
    ids_table = f"{summary.table}_poll_ids"
    eligible_polls = filter_usable_polls(polls).filter(
        F.col("kp_index") >= summary.lowest_kp
    )
    eligible_polls = _with_day(eligible_polls, "observed_time")

    days = distinct_values(eligible_polls, _DAY_COLUMN)
    summary_days = days
    if summary.spans_days and days:
        summary_days = _get_candidate_days(days, store.partitions(summary.table))

    def read_existing(name: str, partitions: list[str]) -> list[DataFrame]:
        return [store.read(name, partitions)] if name in store else []

    def update_summary(new_polls: DataFrame) -> None:
        combined = union_by_name(
            [summary.of_polls(new_polls), *read_existing(summary.table, summary_days)]
        )
        merged = _with_day(summary.merge(combined), summary.time).hint(
            "rebalance", _DAY_COLUMN
        )
        store.write_partitions(
            summary.table, merged, _DAY_COLUMN, replacing=summary_days
        )

    def update_ids(new_polls: DataFrame) -> None:
        new_ids = new_polls.select("poll_id", _DAY_COLUMN).hint(
            "rebalance", _DAY_COLUMN
        )
        store.write_partitions(
            ids_table,
            union_by_name([new_ids, *read_existing(ids_table, days)]),
            _DAY_COLUMN,
        )

    unprocessed = eligible_polls.distinct()
    if ids_table in store:
        unprocessed = unprocessed.join(
            store.read(ids_table, days), "poll_id", "left_anti"
        )
    with materialized(unprocessed) as new_polls:
        run_concurrently(
            store.spark,
            partial(update_summary, new_polls),
            partial(update_ids, new_polls),
        )
    store.commit()


def _get_candidate_days(days: list[str], stored_days: list[str]) -> list[str]:
    """Return the stored partitions from the one preceding the batch's first day onward.

    Intervals are partitioned by end day, so a poll can merge into one from the previous day onward.
    """
    return stored_days[max(bisect_left(stored_days, days[0]) - 1, 0) :]


def _with_day(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(_DAY_COLUMN, utc_date(time_column).cast("string"))


def _polls_to_readings(polls: DataFrame) -> DataFrame:
    return polls.withColumnsRenamed(
        {"poll_id": "last_poll_id", "polled_at": "first_polled_at"}
    ).withColumns({"polls": F.lit(1), "revised": F.lit(False)})


def _merge_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("source", "observed_time").agg(
        F.max_by("kp_index", "last_poll_id").alias("kp_index"),
        F.max_by("storm_scales", "last_poll_id").alias("storm_scales"),
        F.sum("polls").alias("polls"),
        F.min("first_polled_at").alias("first_polled_at"),
        (F.bool_or("revised") | (F.min("kp_index") < F.max("kp_index"))).alias(
            "revised"
        ),
        F.max("last_poll_id").alias("last_poll_id"),
    )


def _polls_to_periods(polls: DataFrame) -> DataFrame:
    return polls.select(
        "source",
        period_start("observed_time", KP_PERIOD).alias("period_start"),
        F.lit(1).alias("polls"),
        F.col("kp_index").alias("total_kp"),
        F.col("kp_index").alias("max_kp"),
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("source", "period_start").agg(
        F.sum("polls").alias("polls"),
        (F.sum("total_kp") / F.sum("polls")).alias("mean_kp"),
        F.max("max_kp").alias("max_kp"),
        aurora_chance(F.max("max_kp")).alias("aurora_chance"),
        F.sum("total_kp").alias("total_kp"),
    )


def _polls_to_episodes(polls: DataFrame) -> DataFrame:
    return polls.select(
        "source",
        F.col("observed_time").alias("first_time"),
        F.col("observed_time").alias("last_time"),
        F.lit(1).alias("polls"),
        F.col("kp_index").alias("peak_kp"),
    )


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    aggregations = (F.sum("polls").alias("polls"), F.max("peak_kp").alias("peak_kp"))
    merged = merge_intervals(episodes, ["source"], EPISODE_GAP, *aggregations)
    return merged.withColumn("aurora_chance", aurora_chance("peak_kp"))


# One row per source and observed time, with the values of its latest poll.
READINGS = PollSummary(
    "readings", _polls_to_readings, _merge_readings, time="observed_time"
)

# One row per source and three-hour period of the Kp scale.
KP_PERIODS = PollSummary(
    "kp_periods", _polls_to_periods, _merge_periods, time="period_start"
)

# One row per source and session of storm-level readings, split at gaps longer than EPISODE_GAP.
STORM_EPISODES = PollSummary(
    "storm_episodes",
    _polls_to_episodes,
    _merge_episodes,
    time="last_time",
    lowest_kp=STORM_KP,
    spans_days=True,
)
