"""Predict from its filings whether an excluded location is claimed as privately served."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.plans.locations import STATUSES
from bandledger.workspace import materialize_with_metrics

RIDGE_PENALTY = 0.01


def predict_claims(unfunded: DataFrame, locations: DataFrame) -> DataFrame:
    """Predict each excluded location's claim probability by logistic regression on filed service.

    Claims with a low probability should be reviewed. Locations whose id is divisible by 5 are
    held out of training for evaluation.
    """
    claims = (
        unfunded.filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.bool_or(F.col("reason") == codes.SERVED_PRIVATELY).alias("claimed_served")
        )
    )
    features = _build_features()
    examples = materialize_with_metrics(
        claims.join(locations, "location_id", "left").select(
            "location_id",
            "claimed_served",
            F.coalesce("offers", F.lit(0)).alias("offers"),
            (F.col("location_id") % 5 == 0).alias("is_holdout"),
            F.col("claimed_served").cast("double").alias("label"),
            *(
                F.zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        ),
        base_rate=F.expr("avg(if(is_holdout, NULL, label))"),
    )
    base_rate = examples.measures["base_rate"]
    if base_rate is not None and 0 < base_rate < 1:
        probability = _fit(examples.frame.filter("NOT is_holdout"), list(features))
    else:
        probability = F.lit(0.5 if base_rate is None else base_rate)
    return examples.frame.select(
        "location_id",
        "claimed_served",
        "offers",
        "is_holdout",
        probability.alias("probability"),
    )


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no feature vectors."""
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(features_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_features() -> dict[str, Column]:
    """Return the feature expressions by name. All end up zero for a location with no filings."""
    return {
        **{f"is_{status}": F.col("service_status") == status for status in STATUSES},
        "fiber": F.col("has_fiber"),
        "log_offers": F.log1p("offers"),
        "log_best_mbps": F.log1p(F.greatest("best_terrestrial_down_mbps", F.lit(0.0))),
    }
