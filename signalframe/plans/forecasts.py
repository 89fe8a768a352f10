"""Forecasts of price direction from history, and how a trained model would have fared live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.feature_table import window_features
from signalframe.operators.neighbours import similar_windows
from signalframe.operators.replay import live_windows
from signalframe.plans import training
from signalframe.plans.sequences import with_split
from signalframe.plans.windows import SIZE, close_windows, decision_time
from signalframe.session import materialize
from signalframe.sources.candles import read_clean_candles
from signalframe.sources.tables import read_table

#: Train windows whose outcomes make up one forecast.
ANALOGS = 10


def ranking_quality(scored: DataFrame, score: str, label: str = "label") -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, with ties counted half; None unless both labels occur.

    Rows without a score or label are left out. Only counts for each distinct score are sorted.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    known = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(known)


def analog_direction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where prices went after the ten train windows shaped most like each val and test window.

    ``up_share`` is the share of those analogs whose next close was higher. How well it ranks the windows of each split is reported
    in the metadata of that column, as ``auc_val`` and ``auc_test``.
    """
    windows = with_split(spark, tables_dir, close_windows(read_clean_candles(spark, tables_dir)), "window_end")
    labels = read_table(spark, tables_dir, "direction_labels").where("horizon = 1").select(
        "series_id", F.col("open_time").alias("window_end"), "label"
    )
    labelled = materialize(
        windows.where("split IS NOT NULL").join(labels, ["series_id", "window_end"], "left").select("series_id", "window_id", "split", "label", "signal")
    )
    asked = labelled.where("split IN ('val', 'test')")
    ids = ["series_id", "window_id"]
    analogs = similar_windows(asked, labelled.where("split = 'train' AND label IS NOT NULL"), ids, ids, ANALOGS, keep=["label"])
    outcomes = analogs.groupBy(*ids).agg(
        F.count(F.lit(1)).cast("int").alias("analogs"),
        F.avg(F.col("similar_label").cast("double")).alias("up_share"),
        F.max("similarity").alias("nearest_similarity"),
    )
    forecast = materialize(
        asked.join(outcomes, ids, "left").select(
            *ids, "split", "label", F.coalesce("analogs", F.lit(0)).alias("analogs"), "up_share", "nearest_similarity"
        )
    )
    quality = {f"auc_{s}": ranking_quality(forecast.where(F.col("split") == s), "up_share") for s in ("val", "test")}
    return forecast.withMetadata("up_share", {name: auc for name, auc in quality.items() if auc is not None})


def live_forecast_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The direction model's forecasts for the test windows, beside those it would have made with the candles known at the time.

    A live forecast uses the latest 64 bars that had come in by then, as they stood. Features are computed again only where these
    differ from the final ones. The area under the ROC curve of both scores is in the metadata of their columns, as ``auc``.
    """
    ids = ["series_id", "window_id"]
    table = training.labelled_feature_table(spark, tables_dir)
    tested = table.where("split = 'test' AND label_h1 IS NOT NULL")
    records = read_table(spark, tables_dir, "candles")
    intervals = records.groupBy("series_id").agg(F.max("interval_s").alias("_interval"))
    decided = tested.select(*ids, "window_end").join(intervals, "series_id").select(
        *ids, "window_end", decision_time("window_end", "_interval").alias("decision_time")
    )
    final = close_windows(read_clean_candles(spark, tables_dir)).select(*ids, F.col("signal").alias("_final"))
    live = materialize(
        live_windows(records, decided, SIZE).join(final, ids).withColumn("same_closes", F.coalesce(F.col("signal") == F.col("_final"), F.lit(False)))
    )
    changed = window_features(live.where("NOT same_closes AND signal IS NOT NULL"), ids, SIZE)
    replayed = tested.select(*training.ID_COLUMNS, "label_h1", "label_h15", F.lit("live").alias("split")).join(changed, ids)

    data = training.model_rows(table.unionByName(replayed))
    model, _, _ = training.fit_direction_model(data)
    score = lambda split, name: training.scored_directions(model, data.where(F.col("split") == split)).select(*ids, "label", F.col("probability_up").alias(name))
    scores = score("test", "final_score").join(score("live", "_replayed").drop("label"), ids, "left")
    result = materialize(
        live.join(scores, ids).select(
            *ids, "decision_time", "label", "final_score",
            F.when(F.col("same_closes"), F.col("final_score")).otherwise(F.col("_replayed")).alias("live_score"), "same_closes",
        )
    )
    for name in ("final_score", "live_score"):
        auc = ranking_quality(result, name)
        result = result.withMetadata(name, {} if auc is None else {"auc": auc})
    return result
