"""Feature tables for training: build, store by split, read, normalise, select and model.

The stored table lives below the session's shared folder, partitioned by ``split``. Jobs
that only read it share one version until its input changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.operators import sequences as sq
from signalframe.operators.distributions import distribution_distances
from signalframe.operators.feature_table import feature_table
from signalframe.operators.positions import day_bucket
from signalframe.operators.scaling import correlations, fitted_scaling, scaled
from signalframe.plans.market import label_pivot
from signalframe.plans.sequences import with_split
from signalframe.plans.windows import SIZE, STRIDE
from signalframe.session import fresh_dir, materialize
from signalframe.sources.candles import read_clean_candles
from signalframe.sources.storage import read_features, write_features
from signalframe.sources.tables import read_table, table_path
from signalframe.sources.versions import current_version

SPLITS = ["train", "val", "test"]
ID_COLUMNS = ["series_id", "window_id", "start_pos", "end_pos", "window_start", "window_end"]


def candle_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six families over 64-close windows (stride 16) of every clean series, with the window's split."""
    clean = read_clean_candles(spark, tables_dir)
    feats = feature_table(
        clean, ["series_id"], ["open_time"], "close", SIZE, STRIDE, bucket=day_bucket("open_time")
    )
    return with_split(spark, tables_dir, feats, "window_end")


def store_feature_table(spark: SparkSession, tables_dir: str) -> str:
    """Build the candle feature table and store it by split in a folder of its own; returns its path.

    Every run writes a complete new version: a split that became empty leaves nothing behind, and
    earlier results stay readable.
    """
    path = fresh_dir(spark, "feature_table")
    write_features(candle_feature_table(spark, tables_dir).where(F.col("split").isNotNull()), path)
    return path


def current_feature_table(spark: SparkSession, tables_dir: str) -> str:
    """Path of the stored candle feature table; it is built only if candles or split ranges have changed since the last time."""
    inputs = [table_path(tables_dir, name) for name in ("candles", "split_ranges")]
    return current_version(spark, f"feature_table_{SIZE}_{STRIDE}", inputs, lambda: store_feature_table(spark, tables_dir))


def window_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide feature table, written by split and read back."""
    return spark.read.parquet(store_feature_table(spark, tables_dir))


def feature_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feature table by split and report the windows stored in each split (0 allowed)."""
    path = store_feature_table(spark, tables_dir)
    counts = spark.read.parquet(path).groupBy("split").agg(F.count(F.lit(1)).alias("windows"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(counts, ["split"], "left").select(
        "split", F.coalesce("windows", F.lit(0)).cast("long").alias("windows")
    )


def feature_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train split of the stored feature table with all its columns."""
    return read_features(spark, current_feature_table(spark, tables_dir), split="train")


def scalar_feature_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    numeric = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def normalise(df: DataFrame, columns: list[str], split_col: str = "split", fit_split: str = "train") -> DataFrame:
    """Z-score ``columns`` with the mean and population std of the ``fit_split`` rows.

    The statistics are one aggregate row (two values per column) brought to the
    driver and applied as literals; a column with zero or undefined spread is
    only centred, and one with no train values is left NULL.
    """
    fit = df.where(F.col(split_col) == fit_split)
    stats = fit.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in columns], *[F.stddev_pop(c).alias(f"{c}__std") for c in columns]
    ).first()
    scaled = []
    for c in columns:
        mean, std = stats[f"{c}__mean"], stats[f"{c}__std"]
        if mean is None:
            scaled.append(F.lit(None).cast("double").alias(c))
            continue
        centred = F.col(c).cast("double") - F.lit(float(mean))
        scaled.append((centred / F.lit(float(std)) if std else centred).alias(c))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *scaled)


def feature_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split of the stored feature table scaled with train-split statistics, stored and read back."""
    table = spark.read.parquet(current_feature_table(spark, tables_dir))
    cols = scalar_feature_columns(table, ID_COLUMNS)
    out = normalise(table, cols)
    path = fresh_dir(spark, "feature_table_normalised")
    write_features(out, path)
    return spark.read.parquet(path)


def labelled_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored features with the horizon-1 and horizon-15 labels at each window's last bar."""
    table = spark.read.parquet(current_feature_table(spark, tables_dir))
    labels = label_pivot(read_table(spark, tables_dir, "direction_labels")).withColumnRenamed("open_time", "window_end")
    return table.join(labels, ["series_id", "window_end"], "left")


def select_features(df: DataFrame, columns: list[str], label: str, keep: int, fit_split: str = "train") -> list[str]:
    """The ``keep`` columns with the largest absolute train-split correlation to ``label``.

    Columns without any spread on train are never chosen.
    """
    fit = df.where((F.col("split") == fit_split) & F.col(label).isNotNull())
    found = correlations(fit, columns, label)
    return sorted(found, key=lambda c: (-abs(found[c]), c))[:keep]


SELECTED_FEATURES = 24


def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the features most correlated with the horizon-1 label on train; store all splits."""
    table = labelled_feature_table(spark, tables_dir)
    cols = scalar_feature_columns(table, [*ID_COLUMNS, "label_h1", "label_h15"])
    chosen = select_features(table, cols, "label_h1", SELECTED_FEATURES)
    out = table.select(*ID_COLUMNS, *chosen, "label_h1", "split")
    path = fresh_dir(spark, "feature_table_selected")
    write_features(out, path)
    return spark.read.parquet(path)


SEQUENCE_WINDOWS = 8


def store_feature_scaling(spark: SparkSession, table: DataFrame) -> str:
    """Choose features and fit their scaling on the train rows of a labelled feature table; returns the stored path."""
    chosen = select_features(table, scalar_feature_columns(table, [*ID_COLUMNS, "label_h1", "label_h15"]), "label_h1", SELECTED_FEATURES)
    path = fresh_dir(spark, "feature_scaling")
    fitted_scaling(table.where(F.col("split") == "train"), chosen).write.parquet(path)
    return path


def training_sequence_dataset(spark: SparkSession, tables_dir: str, scaling_path: str | None = None) -> DataFrame:
    """Selected, scaled features of 8 consecutive labelled windows of a series, stored by split and read back.

    Features and scaling follow from the train split alone. ``scaling_path`` names the stored scaling of an earlier
    run, so that later data is prepared exactly as the model's own was; without it a new one is fitted and stored.
    """
    table = labelled_feature_table(spark, tables_dir)
    scaling = spark.read.parquet(scaling_path or store_feature_scaling(spark, table))
    rows, features = scaled(table.where(F.col("label_h1").isNotNull()), scaling)
    samples = sq.sequence_samples(rows, ["series_id", "split"], ["window_end"], features, "label_h1", SEQUENCE_WINDOWS)
    path = fresh_dir(spark, "training_sequences")
    write_features(samples, path)
    columns = ["series_id", "split", "idx", "end_time", "sequence", "label"]
    return spark.read.schema(samples.select(*columns).schema).parquet(path).select(*columns)


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's values in val and test are from those in train.

    One row for each scalar feature and split: numbers of values, share of missing ones, shift of the mean in standard deviations
    of train, and the Kolmogorov-Smirnov distance of the values, rounded to 9 decimals.
    """
    table = spark.read.parquet(current_feature_table(spark, tables_dir))
    features = scalar_feature_columns(table, ID_COLUMNS)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    values = table.select("split", F.inline(pairs))
    stats = values.groupBy("feature", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    stats = materialize(stats)  # one row for each feature and split
    ks = distribution_distances(values.withColumn("value", F.round("value", 9)), "feature", "value", "split", "train", SPLITS[1:])
    train = stats.where("split = 'train'").select("feature", F.col("n").alias("n_train"), F.col("mean").alias("_mean"), F.col("std").alias("_std"))
    wanted = spark.createDataFrame([(c, s) for c in features for s in SPLITS[1:]], "feature string, split string")
    found = wanted.join(stats, ["feature", "split"], "left").join(train, ["feature"], "left").join(ks, ["feature", "split"], "left")
    return found.select(
        "feature", "split",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_split"),
        (1 - F.col("n") / F.col("rows")).alias("null_share"),
        F.try_divide(F.col("mean") - F.col("_mean"), F.col("_std")).alias("mean_shift"),
        "ks",
    )


def model_rows(table: DataFrame) -> DataFrame:
    """Labelled feature rows as a model takes them: z-scored with train statistics, missing values at the train mean."""
    from pyspark.ml.feature import VectorAssembler

    table = table.where(F.col("label_h1").isNotNull())
    cols = scalar_feature_columns(table, [*ID_COLUMNS, "label_h1", "label_h15"])
    scaled = normalise(table, cols).fillna(0.0, subset=cols)
    return materialize(
        VectorAssembler(inputCols=cols, outputCol="features").transform(
            scaled.withColumn("label", F.col("label_h1").cast("double"))
        ).select("series_id", "window_id", "window_end", "label_h1", "label", "features", "split")
    )


def fit_direction_model(data: DataFrame):
    """The logistic regression fitted on train whose regularisation does best on val, with that setting and its validation AUC."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "val")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    best = None
    for reg in (0.0, 0.01, 0.1):
        model = LogisticRegression(regParam=reg, maxIter=50).fit(train)
        auc = evaluator.evaluate(model.transform(val)) if val.limit(1).count() else float("nan")
        if best is None or (auc == auc and (best[1] != best[1] or auc > best[1])):
            best = (reg, auc, model)
    reg, auc, model = best
    return model, reg, auc


def scored_directions(model, data: DataFrame) -> DataFrame:
    """Windows with the probability that the next close is higher."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(data).select(
        "series_id", "window_id", "window_end", F.col("label_h1").alias("label"),
        vector_to_array("probability")[1].alias("probability_up"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def direction_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression direction model: fit on train, pick regularisation on val, score test.

    Returns the scored test windows with the chosen regularisation and its validation AUC.
    """
    data = model_rows(labelled_feature_table(spark, tables_dir))
    model, reg, auc = fit_direction_model(data)
    scored = scored_directions(model, data.where(F.col("split") == "test"))
    return scored.withColumns({"reg_param": F.lit(reg), "val_auc": F.lit(auc)})
