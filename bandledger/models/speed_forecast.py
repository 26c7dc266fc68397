"""Forecast each tile's download speed for its network's latest quarter.

Log speed is modelled as a per-tile level plus a network-wide quarterly trend plus noise that
decreases with the number of tests. The trend and both variances are estimated per network from
earlier quarters. The forecast is the tile's trend-adjusted mean, shrunk towards the network mean
more strongly for tiles with little history. Only sums are needed, so training is two aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.functions.periods import quarter_index
from bandledger.operators.joins import lookup_join
from bandledger.workspace import materialize, materialize_with_metrics

# Test count at which an observation gets half of the maximum weight.
HALF_WEIGHT_TESTS = 4


def forecast_tiles(tiles: DataFrame) -> DataFrame:
    """Return the predicted and actual speed for each tile and network with historical data."""
    target_quarters = tiles.groupBy("network_type").agg(
        F.max(quarter_index()).alias("target")
    )
    observations = lookup_join(
        tiles.filter("avg_d_kbps > 0"),
        materialize_with_metrics(target_quarters),
        ["network_type"],
    )
    with_offsets = observations.withColumn("t", quarter_index() - F.col("target"))
    histories = materialize(_aggregate_tile_histories(with_offsets))
    tile_level = "(mean_y - trend * mean_t)"
    tile_weight = "coalesce(try_divide(spread, spread + noise / weight), 1)"
    return lookup_join(
        histories, materialize_with_metrics(_fit(histories)), ["network_type"]
    ).selectExpr(
        "quadkey",
        "network_type",
        "history_quarters",
        "last_kbps",
        "actual_kbps",
        f"exp(typical + {tile_weight} * ({tile_level} - typical)) AS predicted_kbps",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a last-value baseline."""
    return forecasts.selectExpr(
        "count(actual_kbps) AS scored",
        "avg(abs(ln(predicted_kbps / actual_kbps))) AS model_error",
        "avg(abs(ln(last_kbps / actual_kbps))) AS baseline_error",
    )


def _aggregate_tile_histories(observations: DataFrame) -> DataFrame:
    """Compute per-tile weighted moments of log speed ``y`` and target-relative quarter ``t``."""
    test_count = "greatest(tests, 1)"
    weighted = observations.selectExpr(
        "*",
        "ln(avg_d_kbps) AS y",
        f"if(t < 0, {test_count} / ({test_count} + {HALF_WEIGHT_TESTS}), NULL) AS w",
    )
    moments = [
        "count(w) AS history_quarters",
        "max_by(avg_d_kbps, if(t < 0, t, NULL)) AS last_kbps",
        "max(if(t = 0, avg_d_kbps, NULL)) AS actual_kbps",
        "sum(w) AS weight",
        *(f"sum(w * {a}) / sum(w) AS mean_{a}" for a in "ty"),
        *(
            f"if(count(w) > 1, sum(w * {a} * {b}) - sum(w * {a}) * sum(w * {b}) / sum(w), 0)"
            f" AS s_{a}{b}"
            for a, b in ("tt", "ty", "yy")
        ),
    ]
    per_tile = weighted.groupBy("quadkey", "network_type").agg(*map(F.expr, moments))
    return per_tile.filter("history_quarters > 0")


def _fit(histories: DataFrame) -> DataFrame:
    """Estimate each network's trend, mean level, noise variance and between-tile variance."""
    trend = "coalesce(try_divide(sum(s_ty), sum(s_tt)), 0)"
    noise_variance = f"greatest(try_divide(sum(s_yy) - {trend} * sum(s_ty), sum(history_quarters - 1)), 0)"
    level_variance = (
        f"var_pop(mean_y) - 2 * {trend} * covar_pop(mean_y, mean_t)"
        f" + pow({trend}, 2) * var_pop(mean_t)"
    )
    return histories.groupBy("network_type").agg(
        F.expr(f"{trend} AS trend"),
        F.expr(f"avg(mean_y) - {trend} * avg(mean_t) AS typical"),
        F.expr(f"{noise_variance} AS noise"),
        F.expr(
            f"greatest({level_variance} - {noise_variance} * avg(1 / weight), 0) AS spread"
        ),
    )
