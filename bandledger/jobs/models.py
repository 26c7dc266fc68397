"""Jobs that train a model on the input tables and score every row."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bandledger.jobs.locations import get_service_for_locations
from bandledger.jobs.subsidy import read_projects
from bandledger.models.institution_type import predict_types
from bandledger.models.link_segments import segment_links
from bandledger.models.project_cost import predict_costs
from bandledger.models.served_claims import predict_claims
from bandledger.models.speed_forecast import compute_forecast_errors, forecast_tiles
from bandledger.sources.schemas import (
    INSTITUTIONS,
    SAMPLES,
    SPEED_TILES,
    UNFUNDED_LOCATIONS,
)
from bandledger.sources.tables import read_table

log = logging.getLogger(__name__)


def tile_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tile's latest-quarter download speed from its history and log the error."""
    forecasts = forecast_tiles(read_table(spark, data_dir, SPEED_TILES))
    error_metrics = compute_forecast_errors(forecasts).first()
    log.info(
        "Mean log error on %d tiles: %s for the model, %s for the last speed",
        *error_metrics
    )
    return forecasts


def project_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's cost and flag projects funded far above the prediction."""
    return predict_costs(*read_projects(spark, data_dir))


def institution_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each institution's type from its name to impute missing and unknown codes."""
    return predict_types(read_table(spark, data_dir, INSTITUTIONS))


def served_claim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each unfunded location is claimed as privately served."""
    unfunded_locations = read_table(spark, data_dir, UNFUNDED_LOCATIONS)
    return predict_claims(
        unfunded_locations,
        get_service_for_locations(spark, data_dir, unfunded_locations),
    )


def link_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the logged connections into five segments by measured performance."""
    return segment_links(read_table(spark, data_dir, SAMPLES))
