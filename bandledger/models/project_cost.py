"""Predict a project's cost from its size, technology mix, state and type."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.plans.subsidy import BLANK_TYPE
from bandledger.workspace import materialize_with_metrics

# A project is an outlier if its subsidy exceeds this multiple of the predicted amount.
OUTLIER_FACTOR = 3

# Ridge penalty, expressed as the number of pseudo-observations shrinking each coefficient to zero.
PRIOR_PROJECTS = 5.0

# Huber threshold. Larger log errors are penalized linearly, which limits the influence of
# placeholder and extreme amounts on the fit.
ROBUST_LOG_ERROR = 0.25

_SHARE_COLUMNS = {f"share_{code}": code for code in codes.TECHNOLOGY_LABELS}


def predict_costs(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Predict the subsidy for each project that has locations and a positive support amount.

    The model is a ridge regression of log dollars per location, refitted once with Huber weights.
    Projects whose id ends in 0 or 5 are held out of training for evaluation.
    """
    examples = materialize_with_metrics(
        _build_features(projects, funded), training=F.count_if(~F.col("is_holdout"))
    )
    train_count = examples.measures["training"]
    if train_count:
        scored_df = _fit_and_score(examples.frame, PRIOR_PROJECTS / train_count)
    else:
        scored_df = examples.frame.withColumn("prediction", F.lit(0.0))
    predicted_usd = F.exp("prediction") * F.col("locations")
    return scored_df.select(
        "project_id",
        "support_usd",
        "locations",
        "is_holdout",
        predicted_usd.alias("predicted_usd"),
        (F.col("support_usd") > predicted_usd * OUTLIER_FACTOR).alias("is_outlier"),
    )


def _build_features(projects: DataFrame, funded: DataFrame) -> DataFrame:
    project_totals = projects.groupBy("project_id").agg(
        F.sum("bead_support").alias("support_usd"),
        F.min("state_usps").alias("state"),
        F.coalesce(F.min(F.upper("project_type")), F.lit(BLANK_TYPE)).alias("type"),
    )
    technology_shares = funded.groupBy("project_id").agg(
        F.count("*").alias("locations"),
        *(
            F.expr(f"avg(int(technology = {code})) AS {name}")
            for name, code in _SHARE_COLUMNS.items()
        ),
    )
    return (
        project_totals.filter("support_usd > 0")
        .join(technology_shares, "project_id")
        .selectExpr(
            "*",
            "ln(locations) AS log_locations",
            "ln(support_usd / locations) AS label",
            "right(project_id, 1) IN ('0', '5') AS is_holdout",
        )
    )


def _fit_and_score(features_df: DataFrame, reg_param: float) -> DataFrame:
    index_cols = ["state_index", "type_index"]
    one_hot_cols = ["state_flags", "type_flags"]
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=["state", "type"], outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=["log_locations", *_SHARE_COLUMNS, *one_hot_cols],
                outputCol="features",
            ),
        ]
    )
    encoded_df = encoder.fit(features_df.filter("NOT is_holdout")).transform(
        features_df
    )
    train_df = encoded_df.filter("NOT is_holdout")

    regression = LinearRegression(regParam=reg_param, solver="normal")
    huber_weight = F.expr(
        f"{ROBUST_LOG_ERROR}D / greatest(abs(label - prediction), {ROBUST_LOG_ERROR}D)"
    )
    weighted_df = (
        regression.fit(train_df).transform(train_df).withColumn("weight", huber_weight)
    )
    return (
        regression.setWeightCol("weight")
        .fit(weighted_df.drop("prediction"))
        .transform(encoded_df)
    )
