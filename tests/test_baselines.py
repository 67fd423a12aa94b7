"""Test that baseline classifiers train on all rows, with bounded partition sizes."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from riskgauge.models import baselines
from riskgauge.models.trees import BoostingSettings


def test_large_training_table_is_repartitioned_to_bound_task_size(spark, monkeypatch):
    original_fit, partition_sizes = Pipeline.fit, []

    def spy_fit(pipeline, df):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(pipeline, df)

    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    monkeypatch.setattr(baselines, "MAX_ROWS_PER_TASK", 300)
    columns = "double(id DIV 300) AS x", "int(id DIV 300) AS risk_label"
    train_df = spark.range(900, numPartitions=1).selectExpr(*columns)
    forest = baselines.build_baseline_classifiers(BoostingSettings())["random_forest"]
    scored_df = baselines.fit_and_predict(forest, train_df, train_df, ["x"])
    assert (
        partition_sizes == [300] * 3
        and scored_df.filter("prediction = risk_label").count() == 900
    )
