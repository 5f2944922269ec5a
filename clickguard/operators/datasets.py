"""Training rows per (ad, day): daily clicks, performance joins, labels, split, encoding."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.columns import category_norm
from clickguard.operators.ordering import global_rank
from clickguard.operators.quantiles import group_quantiles

NUMERIC_FEATURES = ["clicks_day", "impressions", "perf_clicks", "conversions", "ctr", "conversion_rate", "bounce_rate"]
REPORT_FIELDS = ["perf_id", "date", "impressions", "perf_clicks", "ctr", "conversions", "conversion_rate", "bounce_rate", "fraud"]


def ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (ad, UTC calendar day)."""
    return (
        clicks.filter(F.col("ad_id").isNotNull() & F.col("click_time").isNotNull())
        .groupBy("ad_id", F.to_date("click_time").alias("as_of_date"))
        .agg(F.count("*").alias("clicks_day"))
    )


def _reports(perf: DataFrame) -> DataFrame:
    return perf.select(
        "ad_id", "perf_id", "date", "impressions", F.col("clicks").alias("perf_clicks"), "ctr",
        "conversions", "conversion_rate", "bounce_rate", "fraud",
    )


def join_same_day(daily: DataFrame, perf: DataFrame) -> DataFrame:
    """Left join on (ad, day); repeated reports of a day repeat the click row."""
    rep = _reports(perf).withColumnRenamed("date", "as_of_date")
    return daily.join(rep, ["ad_id", "as_of_date"], "left").select(
        "ad_id", "as_of_date", "clicks_day", *[c for c in REPORT_FIELDS if c not in ("date",)]
    )


def join_nearest_day(daily: DataFrame, perf: DataFrame) -> DataFrame:
    """Each (ad, day) with the ad's report closest in date, before or after, at any distance.

    Ties go to the earlier date, then the smaller ``perf_id``.  Both sides are
    unioned per ad and the last report is carried forward and the next one
    backward, so no pairs are formed; a window partition holds one ad's days
    and reports, which is bounded by the calendar, not by click volume.
    """
    rep = _reports(perf).filter(F.col("ad_id").isNotNull())
    report = F.struct(*REPORT_FIELDS)
    report_type = rep.select(report.alias("r")).schema["r"].dataType
    left = daily.select(
        "ad_id", F.col("as_of_date").alias("_d"), "clicks_day", F.lit(1).alias("_is_click"),
        F.lit(None).cast(report_type).alias("_r"),
    )
    right = rep.select(
        "ad_id", F.col("date").alias("_d"), F.lit(None).cast("bigint").alias("clicks_day"), F.lit(0).alias("_is_click"),
        report.alias("_r"),
    )
    both = left.unionByName(right).withColumn("_pid", F.col("_r.perf_id"))
    before = Window.partitionBy("ad_id").orderBy(F.col("_d"), F.col("_is_click"), F.col("_pid").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    after = Window.partitionBy("ad_id").orderBy(F.col("_d"), F.col("_is_click").desc(), F.col("_pid")).rowsBetween(
        0, Window.unboundedFollowing
    )
    marked = both.withColumn("_prev", F.last("_r", ignorenulls=True).over(before)).withColumn(
        "_next", F.first("_r", ignorenulls=True).over(after)
    ).filter(F.col("_is_click") == 1)
    gap_prev = F.datediff(F.col("_d"), F.col("_prev.date"))
    gap_next = F.datediff(F.col("_next.date"), F.col("_d"))
    chosen = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(gap_prev <= gap_next, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    return marked.select("ad_id", F.col("_d").alias("as_of_date"), "clicks_day", chosen.alias("_c")).select(
        "ad_id", "as_of_date", "clicks_day", *[F.col(f"_c.{c}").alias(c) for c in REPORT_FIELDS]
    )


TRAINING_COLUMNS = ["ad_id", "as_of_date", *NUMERIC_FEATURES, "category_norm", "label"]


def training_set(nearest: DataFrame, ads: DataFrame) -> DataFrame:
    """Numeric features as double (NULL is 0.0), the normalized category and the fraud label."""
    joined = nearest.join(ads.select("ad_id", "category"), "ad_id", "left")
    return joined.select(
        "ad_id",
        "as_of_date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        category_norm("category").alias("category_norm"),
        F.coalesce(F.col("fraud"), F.lit(False)).cast("int").alias("label"),
    )


def heuristic_label(rows: DataFrame) -> DataFrame:
    """Busy ad-days without conversions: ``clicks_day >= 50 AND conversions = 0``."""
    return rows.select(
        "ad_id", "as_of_date", ((F.col("clicks_day") >= 50) & (F.col("conversions") == 0)).cast("int").alias("label")
    )


def quantile_label(rows: DataFrame, q: float = 0.98) -> DataFrame:
    """Label the ad-days whose ``clicks_day - 10 * conversions`` reaches its q-quantile."""
    scored = rows.select("ad_id", "as_of_date", (F.col("clicks_day") - F.lit(10.0) * F.col("conversions")).alias("v"))
    t = group_quantiles(scored, [], "v", {"_t": q}).select("_t")
    return scored.crossJoin(F.broadcast(t)).select(
        "ad_id", "as_of_date", "v", F.coalesce(F.col("v") >= F.col("_t"), F.lit(False)).cast("int").alias("label")
    )


def class_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("label").agg(F.count("*").alias("rows"))


def stratified_split(
    rows: DataFrame, test: float = 0.25, seed: int = 42, group: str | None = None, keys: tuple = ("ad_id", "as_of_date")
) -> DataFrame:
    """Assign ``split`` = 'train' or 'test' keeping each label's share.

    Rows are ranked within their label by a seeded hash of their key, with a
    distributed rank (no single-partition window), and the first
    ``round(test * n_label)`` go to test.  With ``group``, whole groups are
    ranked instead, so all rows of a group land on one side.
    """
    if group is None:
        h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
        ranked = rows.withColumn("_h", h)
        w_n = rows.groupBy("label").agg(F.count("*").alias("_n"))
        # Rank within each label by the hash; labels are few, so a per-label
        # offset table is tiny while the rank itself is distributed.
        ranked = global_rank(ranked, [F.col("label"), F.col("_h"), *[F.col(k) for k in keys]], "_g")
        start = ranked.groupBy("label").agg(F.min("_g").alias("_first"))
        ranked = ranked.join(F.broadcast(start), "label").join(F.broadcast(w_n), "label")
        in_test = (F.col("_g") - F.col("_first")) < F.round(F.lit(test) * F.col("_n"))
        return ranked.select(*keys, "label", F.when(in_test, "test").otherwise("train").alias("split"))
    # Group mode: whole groups go to one side.  Groups are ordered by their
    # positive share (then a seeded hash) and every (1/test)-th group is taken,
    # a systematic sample that keeps each class's share close to ``test``.
    groups = rows.groupBy(group).agg((F.sum("label") / F.count("*")).alias("_share"))
    h = F.xxhash64(F.lit(seed), F.col(group))
    ranked = global_rank(groups.withColumn("_h", h), [F.col("_share"), F.col("_h"), F.col(group)], "_g")
    picked = F.floor(F.col("_g") * F.lit(test)) != F.floor((F.col("_g") - 1) * F.lit(test))
    sides = ranked.select(group, F.when(picked, "test").otherwise("train").alias("split"))
    return rows.join(sides, group).select(*keys, "label", "split")


def feature_encoder(input_cols: list[str] = NUMERIC_FEATURES) -> Pipeline:
    """One-hot category (slots in ascending code-point order, unseen gives zeros), then the numbers."""
    # A fixed prefix keeps the code-point order and gives the blank category a
    # non-empty slot name.
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, concat('c:', category_norm) AS _cat FROM __THIS__"),
            StringIndexer(inputCol="_cat", outputCol="_cat_idx", stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat_idx"], outputCols=["_cat_vec"], dropLast=True),
            VectorAssembler(inputCols=["_cat_vec", *input_cols], outputCol="features"),
        ]
    )


def encode_features(rows: DataFrame, fitted: PipelineModel | None = None) -> DataFrame:
    """Feature vectors as arrays of doubles, one row per (ad, day)."""
    model = fitted or feature_encoder().fit(rows)
    return model.transform(rows).select("ad_id", "as_of_date", vector_to_array("features").alias("features"), "label")


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights ``n / (2 * rows_of_class)`` per label present."""
    counts = rows.groupBy("label").agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return counts.crossJoin(total).select(
        "label", "rows", (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


DAY_CLICK_FEATURES = ["uniq_ips_day", "burst_max_day", "night_share_day"]


def with_day_clicks(rows: DataFrame, stats: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add to each ad-day its distinct IPs, largest five-minute burst and share of clicks before 06:00 UTC.

    ``stats`` are the daily click statistics per (ad, IP); the share is that of all
    raw ``clicks``, also those without an IP.
    """
    days = stats.groupBy("ad_id", "as_of_date").agg(
        F.count("*").cast("double").alias("uniq_ips_day"), F.max("burst_max_5min").cast("double").alias("burst_max_day")
    )
    timed = clicks.where("ad_id is not null and click_time is not null").groupBy("ad_id", F.to_date("click_time").alias("as_of_date"))
    nights = timed.agg((F.count_if(F.hour("click_time") < 6) / F.count("*")).alias("night_share_day"))
    keys = ["ad_id", "as_of_date"]
    return rows.join(days, keys, "left").join(nights, keys, "left").fillna(0.0, subset=DAY_CLICK_FEATURES)
