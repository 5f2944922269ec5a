"""Isolation forest (Liu, Ting and Zhou 2008) over numeric feature columns.

MLlib has none, so it is built from Spark steps:

1. Sampling: every row draws a seeded hash per tree; the ``psi`` rows with the
   smallest draws form that tree's sample.  Only rows whose draw falls under a
   small cut-off are exploded, so the sample table is about ``3 * psi`` rows
   per tree, never rows x trees.
2. Fitting: ``applyInPandas`` grows one tree per group on an executor and
   returns it as flat node arrays (at most ``2 * psi - 1`` nodes).
3. Scoring: the trees (a bounded model: trees x nodes numbers) travel with a
   ``mapInPandas`` function that computes every row's mean path length with
   numpy, batch by batch.
4. The outlier cut is the exact 98th percentile of the scores, taken with the
   distributed quantile operator.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.operators.quantiles import group_quantiles

# Ship this module's code with the pandas functions, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EULER = 0.5772156649015329
TREE_SCHEMA = "tree INT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, left ARRAY<INT>, right ARRAY<INT>, size ARRAY<INT>"


def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree as flat arrays; leaves have feature -1 and keep their sample size."""
    feature, threshold, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(len(rows)))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = rows[:, f] < t
        feature[idx], threshold[idx] = f, t
        left[idx] = node(rows[mask], depth + 1)
        right[idx] = node(rows[~mask], depth + 1)
        return idx

    node(x, 0)
    return feature, threshold, left, right, size


def _fit_trees(cols: list[str], max_depth: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        x = pdf[cols].to_numpy(dtype=float)
        f, t, lft, rgt, s = grow_tree(x, np.random.default_rng([seed, tree]), max_depth)
        return pd.DataFrame({"tree": [tree], "feature": [f], "threshold": [t], "left": [lft], "right": [rgt], "size": [s]})

    return fit


def path_lengths(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Mean path length of each row over the trees, with the c(size) leaf adjustment."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for tr in trees:
        feat, thr, lft, rgt, size = (np.asarray(tr[k]) for k in ("feature", "threshold", "left", "right", "size"))
        at = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        while True:
            inner = feat[at] >= 0
            if not inner.any():
                break
            go = rows[inner]
            f = feat[at[go]]
            left_side = x[go, f] < thr[at[go]]
            at[go] = np.where(left_side, lft[at[go]], rgt[at[go]])
            depth[go] += 1
        total += depth + average_path(size[at])
    return total / max(len(trees), 1)


def isolation_forest(
    rows: DataFrame, cols: list[str], keys: list[str], trees: int = 200, contamination: float = 0.02,
    max_samples: int = 256, seed: int = 42,
) -> DataFrame:
    """``anomaly_score`` (s minus its (1 - contamination) quantile) and ``is_outlier`` per row."""
    # The rows are read by several passes (count, sampling, scoring); a
    # reliable checkpoint computes them once and cuts the lineage.
    vec = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).checkpoint(eager=True)
    n = vec.count()
    psi = min(max_samples, n)
    if psi == 0:
        return vec.select(*keys, F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("boolean").alias("is_outlier"))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0

    # Sampling by hash: a cut-off keeping about 3 psi rows per tree, raised until every tree has psi.
    cut = min(1.0, 3.0 * psi / n)
    while True:
        draws = F.filter(
            F.sequence(F.lit(0), F.lit(trees - 1)),
            lambda t: (F.pmod(F.xxhash64(F.lit(seed), t, *[F.col(k) for k in keys]), F.lit(1 << 30)) / F.lit(float(1 << 30))) < F.lit(cut),
        )
        cand = vec.select("*", F.explode(draws).alias("_tree")).withColumn(
            "_u", F.xxhash64(F.lit(seed), F.col("_tree"), *[F.col(k) for k in keys])
        )
        smallest = cand.groupBy("_tree").count().agg(F.min("count"), F.count("*")).first()
        if cut >= 1.0 or (smallest[1] == trees and smallest[0] >= psi):
            break
        cut = min(1.0, cut * 2)
    sample = cand.withColumn("_k", F.row_number().over(Window.partitionBy("_tree").orderBy("_u", *keys))).filter(
        F.col("_k") <= psi
    )
    forest = sample.groupBy("_tree").applyInPandas(_fit_trees(cols, max_depth, seed), TREE_SCHEMA)
    model = [r.asDict() for r in forest.collect()]
    c_psi = float(average_path([psi])[0]) or 1.0

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            s = np.power(2.0, -path_lengths(x, model) / c_psi) if len(x) else np.zeros(0)
            yield pd.DataFrame({**{k: pdf[k] for k in keys}, "_s": s})

    key_types = ", ".join(f"{k} {t}" for k, t in vec.select(*keys).dtypes)
    scored = vec.mapInPandas(score, f"{key_types}, _s DOUBLE").checkpoint(eager=True)
    cut_value = group_quantiles(scored, [], "_s", {"_q": 1.0 - contamination}).select("_q")
    return scored.crossJoin(F.broadcast(cut_value)).select(
        *keys, (F.col("_s") - F.col("_q")).alias("anomaly_score"), (F.col("_s") - F.col("_q") > 0).alias("is_outlier")
    )
