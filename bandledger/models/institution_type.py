"""Predict an institution's type from the words in its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import decode

# Number of feature hashing buckets. Keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 1 << 15


def predict_types(institutions: DataFrame) -> DataFrame:
    """Predict the type of every named institution with a naive Bayes model of its name's words.

    Rows without a known type code are ``unlabelled``. Labelled rows whose id is divisible by 5 form
    the ``holdout`` split for measuring accuracy, and the rest form the ``train`` split.
    """
    type_code = F.col("type_code")
    examples = (
        institutions.filter("entity_name IS NOT NULL")
        .withColumn(
            "known_type", F.when(type_code.isin(*codes.INSTITUTION_TYPES), type_code)
        )
        .select(
            "institution_id",
            "known_type",
            F.when(F.col("known_type").isNull(), "unlabelled")
            .when(F.col("institution_id") % 5 == 0, "holdout")
            .otherwise("train")
            .alias("data_split"),
            F.regexp_extract_all(
                F.lower("entity_name"), F.lit(r"[\p{L}\p{M}]+"), 0
            ).alias("words"),
        )
    )
    train_df = examples.filter("data_split = 'train'")
    classes = sorted(
        row.known_type for row in train_df.select("known_type").distinct().collect()
    )
    if len(classes) > 1:
        label = decode(
            "known_type", {code: float(index) for index, code in enumerate(classes)}
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        classifier = NaiveBayes(probabilityCol="", rawPredictionCol="")
        model = Pipeline(stages=[hashing_tf, classifier]).fit(
            train_df.withColumn("label", label)
        )
        scored_df = model.transform(examples)
        predicted_type = decode("prediction", dict(enumerate(classes)))
    else:
        scored_df = examples
        predicted_type = F.lit([*classes, *codes.INSTITUTION_TYPES][0])
    return scored_df.select(
        "institution_id",
        "known_type",
        "data_split",
        predicted_type.alias("predicted_type"),
    )
