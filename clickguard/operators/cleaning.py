"""Cleaned tables, staging, deduplication and data-quality reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions import columns as C
from clickguard.session import as_timestamp, ts_lit


# -------------------------------------------------------------- clean tables
def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Clean raw clicks: device labels, impossible IP, rows without time dropped.

    No deduplication; an all-NULL ``email`` column is added for the click layout.
    """
    return clicks.filter(F.col("click_time").isNotNull()).select(
        "click_id",
        "ad_id",
        C.clean_ip("ip_address").alias("ip_address"),
        C.clean_device_type("device_type").alias("device_type"),
        "click_time",
        "referrer_url",
        "user_agent",
        F.lit(None).cast("string").alias("email"),
    )


def clean_connections(conns: DataFrame) -> DataFrame:
    """Clean sign-ups: repaired or NULL e-mail, impossible IP blanked; all rows kept."""
    return conns.select(
        "conn_id",
        "ad_id",
        C.clean_ip("ip_address").alias("ip_address"),
        "connection_datetime",
        C.clean_email("email").alias("email"),
    )


def flag_invalid_emails(conns: DataFrame) -> DataFrame:
    """Each sign-up's e-mail with its repaired form and an invalid flag."""
    cleaned = C.clean_email("email")
    return conns.select("conn_id", "email", cleaned.alias("email_clean")).withColumn(
        "invalid_email_flag", F.col("email_clean").isNull()
    )


def email_counts(flagged: DataFrame) -> DataFrame:
    """Invalid and total e-mail counts for the cleaning report."""
    return flagged.agg(
        F.count_if("invalid_email_flag").alias("invalid_emails"), F.count("*").alias("all_emails")
    )


# ------------------------------------------------------------ clean SQL views
def ads_view(ads: DataFrame) -> DataFrame:
    """Ads with an id, name fields trimmed and title-cased, repeated rows removed."""
    def tidy(c):
        return C.title_case(F.trim(F.col(c)), digits_start_words=True).alias(c)

    return (
        ads.filter(F.col("ad_id").isNotNull())
        .select("ad_id", tidy("advertiser"), tidy("campaign_name"), tidy("category"), "created_at")
        .distinct()
    )


def clicks_view(clicks: DataFrame) -> DataFrame:
    """Clicks with a time and an IPv4-shaped address; device lower-cased; no click id."""
    return clicks.filter(F.col("click_time").isNotNull() & C.ipv4_shaped("ip_address")).select(
        "ad_id",
        "ip_address",
        C.normalize_device("device_type").alias("device_type"),
        "click_time",
        "referrer_url",
        "user_agent",
    )


def performance_view(perf: DataFrame) -> DataFrame:
    """Daily reports with non-negative impressions and clicks; no row id."""
    return perf.filter((F.col("impressions") >= 0) & (F.col("clicks") >= 0)).drop("perf_id")


def connections_view(conns: DataFrame) -> DataFrame:
    """All sign-ups; e-mails lower-cased when already well formed, else NULL; no row id."""
    return conns.select("ad_id", "ip_address", "connection_datetime", C.strict_email("email").alias("email"))


# --------------------------------------------------------- staging and dedup
def stage_clicks(clicks: DataFrame, as_of) -> DataFrame:
    """Timed clicks with validated IP, normalized device, referrer domain and five flags."""
    t = as_timestamp(as_of)
    future_limit = t + _dt.timedelta(days=1)
    try:
        ancient_limit = t.replace(year=t.year - 10)
    except ValueError:  # 29 February
        ancient_limit = t.replace(year=t.year - 10, day=28)
    valid = C.is_valid_ipv4("ip_address")
    return clicks.filter(F.col("click_time").isNotNull()).select(
        "click_id",
        "ad_id",
        F.when(valid, F.col("ip_address")).alias("ip_inet"),
        C.normalize_device("device_type").alias("device_type_norm"),
        F.col("click_time").alias("click_ts"),
        C.referrer_domain("referrer_url").alias("ref_domain"),
        "referrer_url",
        "user_agent",
        (F.col("click_time") > ts_lit(future_limit)).alias("future_time"),
        (F.col("click_time") < ts_lit(ancient_limit)).alias("ancient_time"),
        C.bot_user_agent("user_agent").alias("bot_ua"),
        C.missing_device("device_type").alias("missing_device"),
        (~valid).alias("invalid_ip"),
    )


def dedup_clicks(staged: DataFrame) -> DataFrame:
    """First staged click per (ad, IP, second) by time, referrer domain, click id.

    Written as a grouped ``min`` of a struct rather than a ranking window, so
    hot keys are reduced map-side before the shuffle.  NULL ad or IP values
    group together, as they do in SQL grouping.
    """
    cols = [c for c in staged.columns if c != "rn"]
    order = ["click_ts", "ref_domain", "click_id"]
    first = F.min(F.struct(*order, *[c for c in cols if c not in order])).alias("first")
    return (
        staged.groupBy("ad_id", "ip_inet", F.date_trunc("second", "click_ts").alias("_sec"))
        .agg(first)
        .select(*[F.col(f"first.{c}").alias(c) for c in cols])
        .withColumn("rn", F.lit(1))
    )


def quality_kpis(staged: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row of flag counts and the number of repeated clicks removed by dedup."""
    flags = staged.agg(
        F.count("*").alias("total"),
        *[F.count_if(F.col(f)).alias(f) for f in ("invalid_ip", "missing_device", "future_time", "ancient_time", "bot_ua")],
    )
    kept = deduped.agg(F.count("*").alias("n_dedup"))
    return flags.crossJoin(kept).select(
        "total",
        "invalid_ip",
        "missing_device",
        "future_time",
        "ancient_time",
        "bot_ua",
        F.col("total").alias("n_clean"),
        "n_dedup",
        (F.col("total") - F.col("n_dedup")).alias("removed_duplicates"),
    )


def latest_rows(df: DataFrame, time_col: str, tie_col: str, n: int = 5) -> DataFrame:
    """The ``n`` newest rows, NULL times first as in a SQL descending sort."""
    return df.orderBy(F.col(time_col).desc_nulls_first(), F.col(tie_col).desc()).limit(n)


def device_labels(clicks: DataFrame) -> DataFrame:
    """Clicks per device label lower-cased with spaces trimmed; NULL is a group."""
    return clicks.groupBy(F.trim(F.lower("device_type")).alias("device_type_clean")).agg(
        F.count("*").alias("clicks")
    )
