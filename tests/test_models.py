"""Test each model's holdout accuracy and check for target leakage."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandledger.errors import JobError
from bandledger.jobs import locations, models, subsidy
from bandledger.models.institution_type import predict_types
from bandledger.models.link_segments import MEDIAN_COLUMNS, segment_links
from bandledger.models.project_cost import predict_costs
from bandledger.models.served_claims import predict_claims
from bandledger.models.speed_forecast import compute_forecast_errors, forecast_tiles
from bandledger.plans.releases import in_releases, get_latest_releases
from bandledger.sources import schemas
from bandledger.sources.tables import read_table
from tests.building import make_table_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

TILE_COLUMNS = "quadkey network_type data_year data_quarter avg_d_kbps tests"


def test_speed_forecast_beats_naive_baseline_without_leakage(spark, data_dir, caplog):
    with caplog.at_level("INFO", "bandledger"):
        forecasts = models.tile_speed_forecast(spark, data_dir)
    errors = compute_forecast_errors(forecasts).first()
    assert errors.scored > 1000 and errors.model_error < 0.85 * errors.baseline_error
    assert f"{errors.scored} tiles" in caplog.text

    tiles = read_table(spark, data_dir, schemas.SPEED_TILES)
    masked_speed = F.when(~in_releases(get_latest_releases(tiles)), F.col("avg_d_kbps"))
    masked_forecasts = forecast_tiles(tiles.withColumn("avg_d_kbps", masked_speed))
    assert_rows_equal(
        masked_forecasts.drop("actual_kbps"),
        collect_sorted_rows(forecasts.drop("actual_kbps")),
    )


def test_speed_forecast_carries_single_observation_forward(spark):
    tiles = make_table_df(
        spark,
        schemas.SPEED_TILES,
        TILE_COLUMNS,
        ("a", "fixed", 2025, 4, 5000, 0),
        ("a", "fixed", 2026, 1, 0, 1),
        ("a", "fixed", 2026, 2, 7000, 1),
        ("new", "fixed", 2026, 2, 9000, 1),
    )
    assert_rows_equal(forecast_tiles(tiles), [("a", "fixed", 1, 5000, 7000, 5000.0)])


def test_cost_model_beats_flat_rate_baseline_without_leakage(spark, tables_root):
    input_dir = str(tables_root / "sf0.1")
    predictions = models.project_cost_model(spark, input_dir)
    rows = predictions.toPandas()
    training = rows[~rows.is_holdout]
    holdout = rows[rows.is_holdout]
    baseline = holdout.locations * training.support_usd.sum() / training.locations.sum()

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / holdout.support_usd)).mean()

    assert len(holdout) > 100 and mean_abs_log_error(
        holdout.predicted_usd
    ) < 0.7 * mean_abs_log_error(baseline)
    assert (rows.is_outlier == (rows.support_usd > 3 * rows.predicted_usd)).all()

    projects, funded = subsidy.read_projects(spark, input_dir)
    inflated_support = F.expr(
        "bead_support * if(right(project_id, 1) IN ('0', '5'), 50, 1)"
    )
    refit_predictions = predict_costs(
        projects.withColumn("bead_support", inflated_support), funded
    )
    columns = ["project_id", "predicted_usd"]
    assert_rows_equal(
        refit_predictions.select(*columns),
        collect_sorted_rows(predictions.select(*columns)),
    )


def test_type_model_is_accurate_and_ignores_case_and_holdout_labels(spark, data_dir):
    predictions = models.institution_type_model(spark, data_dir)
    holdout = predictions.where("data_split = 'holdout'").toPandas()
    assert (
        len(holdout) > 150
        and (holdout.known_type == holdout.predicted_type).mean() >= 0.8
    )

    perturbed = read_table(spark, data_dir, schemas.INSTITUTIONS).withColumns(
        {
            "entity_name": F.expr(
                "'  ' || translate(entity_name, 'aeioS', 'AEIOs') || ' '"
            ),
            "type_code": F.expr("if(institution_id % 5 = 0, 'G', type_code)"),
        }
    )
    columns = ["institution_id", "predicted_type"]
    assert_rows_equal(
        predict_types(perturbed).select(*columns),
        collect_sorted_rows(predictions.select(*columns)),
    )


def test_claim_model_meets_auc_threshold_without_leakage(spark, data_dir):
    predictions = models.served_claim_model(spark, data_dir)
    holdout = predictions.where("is_holdout").toPandas()
    pos_scores = holdout.probability[holdout.claimed_served].to_numpy()[:, None]
    neg_scores = holdout.probability[~holdout.claimed_served].to_numpy()
    assert (
        len(holdout) > 150
        and ((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean() >= 0.72
    )

    perturbed = read_table(spark, data_dir, schemas.UNFUNDED_LOCATIONS).withColumn(
        "reason", F.expr("if(location_id % 5 = 0, 5, reason)")
    )
    refit_predictions = predict_claims(
        perturbed, locations.location_service_status(spark, data_dir)
    )
    columns = ["location_id", "probability"]
    assert_rows_equal(
        refit_predictions.select(*columns),
        collect_sorted_rows(predictions.select(*columns)),
    )


def test_segments_have_low_variance_and_are_ordered_by_speed(spark, data_dir):
    links = models.link_segments(spark, data_dir).toPandas()
    features = np.log1p(links[list(MEDIAN_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(links.segment)
    assert ((features - by_segment.transform("mean")) ** 2).to_numpy().mean() < 0.1
    speeds = by_segment.median_download_mbps.mean()
    assert list(speeds.index) == [0, 1, 2, 3, 4] and speeds.is_monotonic_increasing


@pytest.mark.parametrize("distinct", [1, 2, 5])
def test_identical_links_share_a_segment(spark, distinct):
    speeds = [1.0] * 40 + [100.0 + step for step in range(distinct - 1)]
    samples = make_table_df(
        spark,
        schemas.SAMPLES,
        " ".join(["link_label", *MEDIAN_COLUMNS.values()]),
        *((str(link_id), speed, 1.0, 1.0, 0.0) for link_id, speed in enumerate(speeds)),
        ("negative", -1.0, 1.0, 1.0, 1.0),
        ("no latency", 1.0, 1.0, None, 1.0),
    )
    actual = collect_sorted_rows(
        segment_links(samples).select("segment", "median_download_mbps")
    )
    assert len(actual) == len(speeds)
    assert sorted(set(actual)) == list(enumerate(sorted(set(speeds))))


def test_segmentation_raises_when_links_do_not_cluster(spark, monkeypatch):
    monkeypatch.setattr("bandledger.models.link_segments.MAX_STARTS", 2)
    corners = [(str(corner), *corner) for corner in product((1.0, 9.0), repeat=4)]
    columns = "link_label download_mbps upload_mbps latency_avg_ms latency_jitter_ms"
    with pytest.raises(JobError, match="No 5 segments"):
        segment_links(make_table_df(spark, schemas.SAMPLES, columns, *corners))


def test_models_without_training_rows_still_predict(spark):
    holdout_row = ("5", "AL", 9.0)
    projects = make_table_df(
        spark, schemas.PROJECTS, "project_id state_usps bead_support", holdout_row
    )
    funded = make_table_df(
        spark, schemas.FUNDED_LOCATIONS, "project_id technology", ("5", 50)
    )
    assert predict_costs(projects, funded).first().predicted_usd > 0
    unlabelled = make_table_df(
        spark, schemas.INSTITUTIONS, "entity_name type_code", ("Oak", "x")
    )
    assert predict_types(unlabelled).first().predicted_type == "S"


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (models.tile_speed_forecast, "predicted_kbps > 0 AND predicted_kbps < 1e300"),
        (models.project_cost_model, "predicted_usd > 0 AND predicted_usd < 1e300"),
        (models.institution_type_model, "predicted_type IN ('S', 'L')"),
        (models.served_claim_model, "probability BETWEEN 0 AND 1"),
        (models.link_segments, "segment BETWEEN 0 AND 4"),
    ],
)
def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir, job, rule):
    assert_rows_equal(job(spark, awkward_dir).selectExpr(rule).distinct(), [(True,)])
