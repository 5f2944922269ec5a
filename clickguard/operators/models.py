"""Fraud classifiers on the (ad, day) training rows, and their evaluation.

Models are MLlib pipelines (category one-hot + numbers, then the estimator),
trained with balanced class weights joined onto the rows.  Evaluation reuses
the exact metric operators, so no step collects scores to the driver.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators import datasets, metrics
from clickguard.operators.ordering import global_rank
from clickguard.sources.scratch import stored

INPUT_COLUMNS = [*datasets.NUMERIC_FEATURES, "category_norm"]
KEYS = ["ad_id", "as_of_date"]

# Spark's deepest tree; stands for "unlimited depth".
MAX_TREE_DEPTH = 30

# Labelled rows that a classifier learns from at most.
MAX_TRAINING_ROWS = 1_000_000


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Attach the balanced weight of each row's label (a two-row table, broadcast)."""
    w = datasets.class_weights(rows).select("label", "weight")
    return rows.join(F.broadcast(w), "label")


def forest_estimator(trees: int = 300, max_depth: int | None = None, min_leaf: int = 1, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=trees,
        maxDepth=MAX_TREE_DEPTH if max_depth is None else max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        seed=seed,
        # More node statistics per pass means fewer passes over the rows for deep trees.
        maxMemoryInMB=2048,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def logistic_estimator(n_rows: int, max_iter: int = 200) -> LogisticRegression:
    """L2 of strength 1 on the weighted loss sum: MLlib's mean-loss form needs regParam = 1 / sum(w)."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        regParam=1.0 / max(n_rows, 1),
        elasticNetParam=0.0,
        standardization=False,
    )


def boosted_estimator(extra: list[str], trees: int = 60, max_depth: int = 4, seed: int = 42) -> Pipeline:
    """Gradient-boosted trees over the encoded features and the ``extra`` number columns."""
    assembler = VectorAssembler(inputCols=["features", *extra], outputCol="_all_features")
    boosted = GBTClassifier(
        featuresCol="_all_features",
        labelCol="label",
        weightCol="weight",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.1,
        subsamplingRate=0.8,
        cacheNodeIds=True,
        seed=seed,
    )
    return Pipeline(stages=[assembler, boosted])


def bounded_rows(train: DataFrame, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them chosen by a hash of their keys if there are more."""
    n = train.count()
    if n <= max_rows:
        return train
    draw = F.pmod(F.xxhash64(F.lit("fit"), *[F.col(k) for k in KEYS]), F.lit(1 << 30))
    return train.where(draw < int((1 << 30) * max_rows / n))


def fit_pipeline(train: DataFrame, estimator, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """Fit the encoder and the estimator on weighted training rows.

    A forest grows with its rows and must fit on the driver, so at most about
    ``max_rows`` labelled rows are learned from; every row is scored.  Each
    partition sends statistics of every tree node, so there is one per core.
    """
    stages = datasets.feature_encoder().getStages()
    rows = with_class_weights(bounded_rows(train, max_rows))
    return Pipeline(stages=[*stages, estimator]).fit(rows.coalesce(train.sparkSession.sparkContext.defaultParallelism))


def positive_probability(model: PipelineModel, rows: DataFrame, name: str = "pred_proba") -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn(name, vector_to_array("probability")[1]).drop(
        "features", "_cat", "_cat_idx", "_cat_vec", "_all_features", "rawPrediction", "probability", "prediction"
    )


def split_rows(rows: DataFrame, test: float = 0.25, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    sides = datasets.stratified_split(rows, test, seed).select(*KEYS, "split")
    marked = rows.join(sides, KEYS)
    return marked.filter("split = 'train'").drop("split"), marked.filter("split = 'test'").drop("split")


def evaluate(scored: DataFrame, score: str, label: str = "label", target_recall: float = 0.8) -> dict:
    """The metrics record: rows, ROC-AUC, average precision, tuned threshold; confusion and report at 0.5 and at that threshold.

    Every value is a fixed-size aggregate, so bringing it to the driver is bounded.
    """
    s = scored.select(F.col(score).alias("score"), F.col(label).alias("label"))
    curve = metrics.pr_curve(s)
    tuned = metrics.tune_threshold(curve, target_recall)
    cms = metrics.confusion_matrix(s, tuned).collect()
    counts = "threshold_kind STRING, threshold DOUBLE, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT"
    report = {
        r["threshold_kind"]: metrics.classification_report(s.sparkSession.createDataFrame([r], counts)).collect() for r in cms
    }
    t = tuned.collect()
    return {
        "rows": sum(cms[0][c] for c in ("tn", "fp", "fn", "tp")),
        "roc_auc": metrics.roc_auc(s).first()["roc_auc"],
        "average_precision": metrics.average_precision(s).first()["average_precision"],
        "confusion_matrices": {r["threshold_kind"]: [[r["tn"], r["fp"]], [r["fn"], r["tp"]]] for r in cms},
        "classification_report": {r["name"]: r.asDict() for r in report["default"]},
        "classification_report_tuned": {r["name"]: r.asDict() for r in report.get("tuned", [])},
        "tuned_threshold": t[0].asDict() if t else None,
    }


def at_top(scored: DataFrame, score: str, k: int) -> dict:
    """Precision and recall of reviewing only the ``k`` rows with the highest scores."""
    top = scored.orderBy(F.col(score).desc(), *KEYS).limit(k)
    rows, hits = top.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    positives = scored.where("label = 1").count()
    return {"k": k, "precision": hits / rows if rows else None, "recall": hits / positives if positives else None}


def label_predictions(scored: DataFrame, score: str, threshold: float | None) -> DataFrame:
    t = 0.5 if threshold is None else threshold
    return scored.select(
        *KEYS,
        F.col("label").alias("label_true"),
        F.col(score),
        (F.col(score) >= 0.5).cast("int").alias(f"pred_label_05"),
        (F.col(score) >= F.lit(t)).cast("int").alias("pred_label_best"),
    )


# ------------------------------------------------------- permutation importance
def permutation_importance(
    model: PipelineModel, test: DataFrame, columns: list[str] = INPUT_COLUMNS, repeats: int = 10, seed: int = 42
) -> DataFrame:
    """Mean and population std of the accuracy drop when one input column is re-paired at random.

    Every (column, repeat) variant re-pairs values by matching two distributed
    ranks (by key, and by a seeded hash), all variants are unioned, and the
    model scores them in a single pass.  A variant sorts and moves only the value
    that each row lends, and meets the whole rows where they are.
    """
    base = stored(global_rank(test.withColumn("_h0", F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS])), [F.col("_h0"), *[F.col(k) for k in KEYS]], "_r"))
    variants = test.sparkSession.createDataFrame(
        [(c, r) for c in columns for r in range(repeats)], "feature STRING, rep INT"
    )
    # One column for each type among the lent values; all but the feature's own are null.
    types = {c: t for c, t in base.dtypes if c in columns}
    lent = {t: f"_lent_{i}" for i, t in enumerate(sorted(set(types.values())))}
    values = [F.coalesce(*[F.when(F.col("feature") == c, F.col(c)) for c in columns if types[c] == t]).alias(n) for t, n in lent.items()]
    # Each variant ranks every row by its own hash; the row at rank i lends its value to base row i.
    donors = base.crossJoin(F.broadcast(variants)).select(
        "feature", "rep", F.xxhash64(F.lit(seed + 1), "feature", "rep", *[F.col(k) for k in KEYS]).alias("_h"), *KEYS, *values
    )
    donors = global_rank(donors, [F.col("feature"), F.col("rep"), F.col("_h"), *[F.col(k) for k in KEYS]], "_g")
    # All variants have as many rows, and follow each other in the order of feature and repeat.
    rows = base.count()
    donors = donors.select("feature", "rep", ((F.col("_g") - 1) % F.lit(max(rows, 1)) + 1).alias("_r"), *lent.values())
    permuted = base.join(donors, "_r").select(
        "label", "feature", "rep",
        *[F.when(F.col("feature") == c, F.col(lent[types[c]])).otherwise(F.col(c)).alias(c) for c in columns],
    )
    acc_base = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("_b"))
    acc = (
        model.transform(permuted)
        .groupBy("feature", "rep")
        .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("_a"))
    )
    drops = acc.crossJoin(acc_base).withColumn("_drop", F.col("_b") - F.col("_a"))
    return drops.groupBy("feature").agg(
        F.avg("_drop").alias("importance_mean"), F.stddev_pop("_drop").alias("importance_std")
    )


# -------------------------------------------------------------- calibration
def fold_of(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    return rows.withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS]), F.lit(folds)).cast("int"))


def calibrated_forest(train: DataFrame, test: DataFrame, folds: int = 3, seed: int = 42, trees: int = 300) -> DataFrame:
    """Isotonic calibration per held-out fold; the test probability is the mean of the fold maps.

    The folds are independent Spark jobs and are fitted concurrently.
    """
    marked = fold_of(train, folds, seed).cache()

    def one_fold(f: int) -> DataFrame:
        fit_rows = marked.filter(F.col("_fold") != f).drop("_fold")
        held = marked.filter(F.col("_fold") == f).drop("_fold")
        forest = fit_pipeline(fit_rows, forest_estimator(trees=trees, seed=seed))
        iso = IsotonicRegression(featuresCol="p", labelCol="label", predictionCol="cal", isotonic=True).fit(
            positive_probability(forest, held, "p").withColumn("label", F.col("label").cast("double"))
        )
        scored = iso.transform(positive_probability(forest, test, "p"))
        return scored.select(*KEYS, F.col("label").alias("label_true"), F.col("cal").alias(f"_c{f}"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        outs = list(pool.map(one_fold, range(folds)))
    out = outs[0]
    for o in outs[1:]:
        out = out.join(o.drop("label_true"), KEYS)
    mean = sum((F.col(f"_c{f}") for f in range(folds)), F.lit(0.0)) / F.lit(float(folds))
    return out.select(*KEYS, "label_true", F.least(F.greatest(mean, F.lit(0.0)), F.lit(1.0)).alias("pred_proba_cal"))


# ------------------------------------------------------------ random search
# Trees x maximum depth (None = unlimited) x minimum rows per leaf.
SEARCH_GRID = [
    (t, d, leaf) for t in (200, 300, 500) for d in (None, 10, 20) for leaf in (1, 2, 4)
]


def random_search(train: DataFrame, n: int = 12, folds: int = 3, seed: int = 42, parallelism: int = 4) -> tuple[DataFrame, tuple]:
    """Mean cross-validated average precision of ``n`` drawn forest settings, ranked.

    Returns the ranking and the best setting (ties to fewer trees).  The
    settings x folds fits are independent and run ``parallelism`` at a time.
    """
    drawn = random.Random(seed).sample(SEARCH_GRID, min(n, len(SEARCH_GRID)))
    marked = fold_of(train, folds, seed).cache()

    def score(task):
        (trees, depth, leaf), f = task
        model = fit_pipeline(marked.filter(F.col("_fold") != f).drop("_fold"), forest_estimator(trees, depth, leaf, seed))
        held = positive_probability(model, marked.filter(F.col("_fold") == f).drop("_fold"), "p")
        ap = metrics.average_precision(held.select(F.col("p").alias("score"), "label")).first()[0]
        return 0.0 if ap is None else float(ap)

    tasks = [(setting, f) for setting in drawn for f in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aps = list(pool.map(score, tasks))
    marked.unpersist()
    results = [(*drawn[i], sum(aps[i * folds:(i + 1) * folds]) / folds) for i in range(len(drawn))]
    ordered = sorted(results, key=lambda r: (-r[3], r[0], -1 if r[1] is None else r[1], r[2]))
    ranked = [(t, d, leaf, s, i + 1) for i, (t, d, leaf, s) in enumerate(ordered)]
    df = train.sparkSession.createDataFrame(
        ranked, "n_trees INT, max_depth INT, min_leaf INT, mean_average_precision DOUBLE, rank INT"
    )
    return df, ordered[0][:3]
