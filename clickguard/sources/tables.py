"""Declared schemas of the raw and derived tables, and readers that apply them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "ads": "ad_id STRING, advertiser STRING, campaign_name STRING, category STRING, created_at TIMESTAMP",
    "raw_clicks": (
        "click_id BIGINT, ad_id STRING, ip_address STRING, device_type STRING, "
        "click_time TIMESTAMP, referrer_url STRING, user_agent STRING"
    ),
    "ad_performance": (
        "perf_id BIGINT, ad_id STRING, date DATE, impressions INT, clicks INT, ctr DECIMAL(5,4), "
        "conversions INT, conversion_rate DECIMAL(5,4), bounce_rate DECIMAL(5,4), fraud BOOLEAN"
    ),
    "ad_connections": (
        "conn_id BIGINT, ad_id STRING, ip_address STRING, connection_datetime TIMESTAMP, email STRING"
    ),
    "source_clicks": (
        "ip BIGINT, app INT, device INT, os INT, channel INT, "
        "click_time STRING, attributed_time STRING, is_attributed INT"
    ),
    "enriched_clicks": (
        "ip BIGINT, app INT, device INT, os INT, channel INT, click_time STRING, "
        "attributed_time STRING, is_attributed INT, ad_id STRING, user_id STRING, country STRING, "
        "device_fingerprint STRING, connection_type STRING, email STRING, fraud_cluster_id INT, "
        "is_synthetic_fraud BOOLEAN"
    ),
    "prior_signals": (
        "as_of_date DATE, ad_id STRING, ip_address STRING, clicks_day INT, uniq_devices_day INT, "
        "uniq_referrers_day INT, burst_max_5min INT, uniq_ads_ip_24h INT, ctr_7d DECIMAL(6,4), "
        "conv_rate_7d DECIMAL(6,4), night_click_rate DECIMAL(6,4), invalid_ip_flag BOOLEAN, "
        "missing_device_flag BOOLEAN, suspicious_ctr_flag BOOLEAN"
    ),
    "risk_snapshots": (
        "snapshot_date DATE, ip_address STRING, total_clicks BIGINT, total_conversions BIGINT, "
        "click_to_conv_ratio DOUBLE, avg_time_between_clicks_sec DOUBLE, unique_devices_per_ip BIGINT, "
        "avg_email_risk_score DOUBLE, fraud_risk_score INT, fraud_suspected BOOLEAN"
    ),
}

# The stored daily signal table has the same layout as its earlier-run copy.
SIGNALS_SCHEMA = SCHEMAS["prior_signals"]

# Primary keys of the raw tables; the signal table's key has three parts.
KEYS: dict[str, list[str]] = {
    "ads": ["ad_id"],
    "raw_clicks": ["click_id"],
    "ad_performance": ["perf_id"],
    "ad_connections": ["conn_id"],
    "prior_signals": ["as_of_date", "ad_id", "ip_address"],
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of one table of a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of ``root`` and give it its declared column types.

    The scan stays a plain Parquet relation, so filters and projections applied
    later are pushed into the reader by Catalyst.
    """
    df = spark.read.parquet(table_path(root, name))
    if name not in SCHEMAS:
        return df
    return conform_types(df, schema_of(name))


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, casting only where the stored type differs."""
    present = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV export with a header under a declared schema (never inferred)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def load_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
