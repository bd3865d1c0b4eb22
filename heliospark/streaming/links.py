"""Stream-stream join of CMEs to their linked flares, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliospark.functions.solar import linked_ids
from heliospark.functions.times import minutes_between, period_number
from heliospark.plans.links import LAUNCH_DELAY
from heliospark.session import temporary_settings
from heliospark.storage import files
from heliospark.streaming.batches import start

LINKED_PAIRS = "flare_cme_links"

# Both are fixed when a stream first starts: the number of state partitions, and the number of
# salt buckets for CMEs linked to the same flare. Each flare is stored once per salt bucket.
STATE_PARTITIONS_SETTING = "spark.heliospark.links.statePartitions"
SALT_BUCKETS_SETTING = "spark.heliospark.links.spread"

_DEFAULT_SALT_BUCKETS = 4
_TIME_BUCKET = timedelta(days=1)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def join_linked_pairs(
    flares: DataFrame,
    cmes: DataFrame,
    max_delay: timedelta = LAUNCH_DELAY,
    spread: int = _DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join each staged CME to its linked flares that began at most `max_delay` before it.

    Supports streaming and batch DataFrames. The join key includes the day and one of `spread`
    salt values to reduce skew when many CMEs link to the same flare.
    """
    window_start = F.col("start_time") - F.lit(max_delay)
    days = F.sequence(
        period_number(window_start, _TIME_BUCKET),
        period_number("start_time", _TIME_BUCKET),
    )
    linked_id = F.explode(F.array_distinct(linked_ids("linked_events"))).alias("flr_id")
    cme_links = cmes.select("cme_id", "start_time", linked_id).withColumn(
        "day", F.explode(days)
    )
    bucketed_flares = flares.dropna(subset="begin_time").select(
        "flr_id",
        "class_type",
        "begin_time",
        period_number("begin_time", _TIME_BUCKET).alias("day"),
    )
    salted_flares = bucketed_flares.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    )
    return (
        cme_links.withColumn("salt", F.pmod(F.hash("cme_id"), F.lit(spread)))
        .join(salted_flares, ["flr_id", "day", "salt"])
        .filter(F.col("begin_time").between(window_start, F.col("start_time")))
        .select("cme_id", "flr_id", "class_type", "begin_time", "start_time")
        .withColumn("delay_minutes", minutes_between("begin_time", "start_time"))
    )


def maintain_linked_pairs(
    flares: DataFrame,
    cmes: DataFrame,
    output_dir: str,
    *,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join two streams of staged events and append the deduplicated pairs to a Parquet table.

    Either side may arrive weeks late, so no watermark evicts the join state. The state holds a
    few narrow columns per event and is stored on disk in RocksDB rather than on the heap.
    Redelivered events don't produce duplicate pairs.

    Args:
        state_partitions: The number of state partitions if `STATE_PARTITIONS_SETTING` is unset.
            If neither is set, the session's shuffle partition count is used.
    """
    spark = flares.sparkSession
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if (
        num_partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None)
        or state_partitions
    ):
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    pairs = join_linked_pairs(
        flares, cmes, spread=_resolve_salt_buckets(spark, output_dir)
    )
    writer = pairs.dropDuplicates(["cme_id", "flr_id"]).writeStream.format("parquet")
    with temporary_settings(spark, settings):
        writer = writer.option("path", f"{output_dir}/{LINKED_PAIRS}")
        return start(writer, output_dir, LINKED_PAIRS, every)


def _resolve_salt_buckets(spark: SparkSession, output_dir: str) -> int:
    """Return the salt bucket count saved on first start; changing it would miss flares in state."""
    path = f"{output_dir}/checkpoints/{LINKED_PAIRS}.spread"
    if not files.exists(spark, path):
        files.write_text(
            spark,
            path,
            spark.conf.get(SALT_BUCKETS_SETTING, str(_DEFAULT_SALT_BUCKETS)),
        )
    return int(files.read_text(spark, path))
