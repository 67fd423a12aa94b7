"""Standard MLlib classifiers used as baselines for the boosted model."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import PROBABILITY_COLUMNS
from riskgauge.models.trees import BoostingSettings
from riskgauge.operators.folds import class_weights

# MLlib caches rows as objects, which take several times as much memory as their stored form.
MAX_ROWS_PER_TASK = 250_000

_TARGET = {"labelCol": "risk_label", "weightCol": "class_weight"}


def build_baseline_classifiers(settings: BoostingSettings) -> dict[str, Estimator]:
    """Build a logistic regression, and a random forest with the boosted model's tree limits."""
    random_forest = RandomForestClassifier(
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        **_TARGET,
    )
    logistic_regression = LogisticRegression(family="multinomial", **_TARGET)
    return {"logistic_regression": logistic_regression, "random_forest": random_forest}


def fit_and_predict(
    classifier: Estimator,
    training: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Fit with balanced class weights; add ``prediction`` and class probabilities to ``test_df``."""
    # Safe to broadcast: there is only one row per class.
    weights_df = F.broadcast(class_weights(training, folds=[]))
    num_partitions = math.ceil(training.count() / MAX_ROWS_PER_TASK)
    if num_partitions > training.rdd.getNumPartitions():
        training = training.repartition(num_partitions)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = Pipeline(stages=[assembler, classifier]).fit(
        training.join(weights_df, "risk_label")
    )
    probs = vector_to_array(F.col("probability"))
    return model.transform(test_df).select(
        *test_df.columns,
        F.col("prediction").cast("int"),
        *(
            F.zeroifnull(F.get(probs, k)).alias(name)
            for k, name in enumerate(PROBABILITY_COLUMNS)
        ),
    )
