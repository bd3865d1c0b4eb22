"""Queries that fit a model, save it with its metrics, and return its held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.functions.kp import aurora_chance
from heliospark.models import shapes, training
from heliospark.models.ejections import build_storm_examples, build_transit_examples
from heliospark.models.next_kp import build_next_kp_examples
from heliospark.models.region_flares import build_region_day_examples
from heliospark.queries.inputs import (
    resolve_output_folder,
    get_output_store,
    read_staged,
)
from heliospark.schemas import ANALYSES, CMES, FLARES, KP_READINGS, STORMS

CLUSTER_CENTRES = "cluster_centres"


def cme_storm_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on CME speed, width and direction to predict which CMEs cause a storm."""
    examples = build_storm_examples(
        *read_staged(spark, data_dir, CMES, ANALYSES, STORMS)
    )
    forecast = training.train_classifier(
        examples, resolve_output_folder(spark, output_dir)
    )
    return forecast.rows.select("cme_id", "caused_storm", "probability")


def cme_transit_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a regressor on CME speed and width to predict the transit time to storm onset."""
    forecast = training.train_regressor(
        build_transit_examples(*read_staged(spark, data_dir, CMES, ANALYSES, STORMS)),
        resolve_output_folder(spark, output_dir),
        measure=training.mean_absolute_error,
    )
    return forecast.rows.select(
        "gst_id",
        "cme_id",
        F.col("label").alias("actual_hours"),
        F.col("prediction").alias("predicted_hours"),
    )


def next_kp_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a regressor to predict a storm's next Kp reading and forecast the aurora chance."""
    forecast = training.train_regressor(
        build_next_kp_examples(*read_staged(spark, data_dir, KP_READINGS)),
        resolve_output_folder(spark, output_dir),
        measure=training.root_mean_squared_error,
        baseline=F.col("previous_kp"),
    )
    return forecast.rows.select(
        "kp_id",
        "previous_kp",
        F.col("label").alias("actual_kp"),
        F.col("prediction").alias("predicted_kp"),
        F.when(F.isnotnull("prediction"), aurora_chance("prediction")).alias(
            "predicted_chance"
        ),
    )


def region_flare_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on a region's recent flares to predict a major flare the next day."""
    examples = build_region_day_examples(*read_staged(spark, data_dir, FLARES))
    forecast = training.train_classifier(
        examples, resolve_output_folder(spark, output_dir)
    )
    return forecast.rows.select(
        "active_region_num", "day", "major_next_day", "probability"
    )


def cme_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    families: int = 5,
) -> DataFrame:
    """Cluster CMEs by speed and width, and write the cluster centres."""
    clustered = shapes.cluster_shapes(*read_staged(spark, data_dir, ANALYSES), families)
    store = get_output_store(spark, output_dir)
    store.write(CLUSTER_CENTRES, shapes.compute_cluster_centres(clustered))
    store.commit()
    return clustered
