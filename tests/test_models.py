"""Tests for forecast accuracy on held-out data and for clustering quality."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from heliospark.models.region_flares import build_region_day_examples
from heliospark.models.shapes import cluster_shapes
from heliospark.queries import forecasts, sql
from heliospark.schemas import ANALYSES, FLARES, KP_READINGS
from heliospark.storage.table_store import TableStore
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_staged_df,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def table(name, data_dir):
    return run_sql(sql.get_statement(name), data_dir).to_pandas()


def assert_examples(result_pdf, expected_pdf):
    """Assert that the result contains exactly the expected held-out examples."""
    pdfs = (result_pdf[list(expected_pdf.columns)], expected_pdf)
    assert_same_rows(*(pa.Table.from_pandas(pdf, preserve_index=False) for pdf in pdfs))


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_saved_metrics(folder):
    (path,) = folder.glob("run-*/metrics.json")
    return json.loads(path.read_text())


def test_storm_model_meets_auc_threshold(spark, sample, tmp_path):
    result_pdf = forecasts.cme_storm_model(
        spark, sample, output_dir=str(tmp_path)
    ).toPandas()
    storm_linked_ids = table("event_mentions", sample).query("from_type == 'GST'").to_id
    holdout_pdf = table("stage_cmes", sample).query("start_time >= '2023-07-01'")[
        ["cme_id"]
    ]
    assert_examples(
        result_pdf,
        holdout_pdf.assign(caused_storm=holdout_pdf.cme_id.isin(storm_linked_ids)),
    )

    auc = area_under_roc(result_pdf.caused_storm, result_pdf.probability)
    assert auc >= 0.78
    assert read_saved_metrics(tmp_path) == {"area_under_roc": pytest.approx(auc)}
    assert (
        LogisticRegressionModel.load(str(next(tmp_path.glob("run-*/model")))).numClasses
        == 2
    )


def test_kp_model_beats_persistence_baseline(spark, sample, tmp_path):
    result_pdf = forecasts.next_kp_model(
        spark, sample, output_dir=str(tmp_path)
    ).toPandas()
    readings_pdf = table("stage_kp_readings", sample).dropna(subset="observed_time")
    readings_pdf = readings_pdf.query("0 <= kp_index <= 9").sort_values(
        ["observed_time", "kp_id"]
    )
    holdout_pdf = readings_pdf.assign(
        previous_kp=readings_pdf.groupby("gst_id").kp_index.shift(),
        actual_kp=readings_pdf.kp_index,
    ).query("observed_time >= '2023-07-01'")
    assert_examples(
        result_pdf, holdout_pdf[["kp_id", "previous_kp", "actual_kp"]].dropna()
    )

    model_rmse, baseline_rmse = (
        np.sqrt(((predictions - result_pdf.actual_kp) ** 2).mean())
        for predictions in (result_pdf.predicted_kp, result_pdf.previous_kp)
    )
    assert model_rmse <= 0.8 * baseline_rmse
    assert result_pdf.predicted_kp.between(0, 9).all()
    assert list(read_saved_metrics(tmp_path).values()) == pytest.approx(
        [model_rmse, baseline_rmse]
    )


def test_region_flare_model_meets_auc_threshold(spark, data_root):
    result_pdf = forecasts.region_flare_model(spark, f"{data_root}/sf0.1").toPandas()
    flares_pdf = table("stage_flares", f"{data_root}/sf0.1").query(
        "begin_time >= '2023-07-01'"
    )
    flares_pdf = flares_pdf.dropna(subset="active_region_num")
    major_flares_pdf = flares_pdf[flares_pdf.flare_class.isin(["M", "X"])]
    positive_region_days = set(
        zip(
            major_flares_pdf.active_region_num,
            (major_flares_pdf.begin_time - np.timedelta64(1, "D")).dt.date,
        )
    )
    region_days = set(zip(flares_pdf.active_region_num, flares_pdf.begin_time.dt.date))
    assert sorted(
        zip(result_pdf.active_region_num, result_pdf.day, result_pdf.major_next_day)
    ) == sorted(
        (*region_day, region_day in positive_region_days) for region_day in region_days
    )
    assert area_under_roc(result_pdf.major_next_day, result_pdf.probability) >= 0.70


def test_region_features_do_not_leak_future_data(spark):
    def collect_examples(*days):
        flare = {"activeRegionNum": 1, "classType": "X1"}
        flares = [flare | {"beginTime": f"2023-06-{day}T12:00Z"} for day in days]
        return collect_sorted_rows(
            build_region_day_examples(make_staged_df(spark, FLARES, flares)),
            "day",
            "inputs",
        )

    assert collect_examples(28, 29, 30) == collect_examples(28, 29)


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (forecasts.cme_storm_model, "probability"),
        (forecasts.cme_transit_model, "predicted_hours"),
        (forecasts.next_kp_model, "predicted_chance"),
        (forecasts.region_flare_model, "probability"),
    ],
)
def test_predictions_are_null_without_training_examples(
    spark, awkward_dir, query, estimate
):
    assert set(collect_sorted_rows(query(spark, awkward_dir), estimate)) == {(None,)}


def test_kp_model_predicts_with_single_training_example(spark, tmp_path):
    readings = [
        {
            "kp_id": f"k{year}",
            "gstID": "g",
            "observedTime": f"{year}-01-01T00:00Z",
            "kpIndex": 6.0,
        }
        for year in (2022, 2023, 2024)
    ]
    result_df = forecasts.next_kp_model(
        spark, write_tables(tmp_path, {KP_READINGS: readings})
    )
    assert collect_sorted_rows(result_df) == [("k2024", 6.0, 6.0, 6.0, "moderate")]


def test_clusters_are_compact_and_converged(spark, sample, tmp_path):
    result_pdf = forecasts.cme_shape_clusters(
        spark, sample, output_dir=str(tmp_path)
    ).toPandas()
    valid_pdf = table("stage_analyses", sample).query(
        "0 < speed <= 5000 and 0 < half_angle <= 180"
    )
    assert_examples(result_pdf, valid_pdf[["analysis_link", "speed", "half_angle"]])

    features_pdf = result_pdf[["speed", "half_angle"]]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centres_pdf = scaled_pdf.groupby(result_pdf.cluster).mean()
    sq_distances = ((scaled_pdf.to_numpy()[:, None] - centres_pdf.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result_pdf)), result_pdf.cluster]
    assert (
        list(centres_pdf.index) == [0, 1, 2, 3, 4]
        and centres_pdf.speed.is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.30 * (scaled_pdf.to_numpy() ** 2).sum()

    saved_centres_df = TableStore(spark, str(tmp_path)).read(forecasts.CLUSTER_CENTRES)
    mean_speeds = result_pdf.groupby("cluster").speed.mean().to_dict()
    assert dict(
        collect_sorted_rows(saved_centres_df, "cluster", "speed")
    ) == pytest.approx(mean_speeds)


@pytest.mark.parametrize("speeds", [[], [400], [900, 400], [400, 401, 402, 403, 4000]])
def test_up_to_k_distinct_shapes_get_separate_clusters(spark, speeds):
    invalid_speeds = [float("nan"), -999, 0, 5001, None]
    analysis = {"analysis_link": "a", "halfAngle": 30}
    rows = [analysis | {"speed": speed} for speed in speeds * 3 + invalid_speeds]
    clustered_df = cluster_shapes(make_staged_df(spark, ANALYSES, rows))
    assert collect_sorted_rows(clustered_df, "cluster", "speed") == sorted(
        list(enumerate(sorted(speeds))) * 3
    )
