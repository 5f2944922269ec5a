"""Identity fields of the enriched click log: ingest, hubs, alias groups, country hops, rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions import columns as C

SOURCE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
STRICT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(col, fmt: str = SOURCE_TIME_FORMAT):
    """Text to timestamp (UTC); NULL, empty or unparseable text gives NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.nullif(F.trim(text), F.lit("")), F.lit(fmt))


def derive_identities(source: DataFrame) -> DataFrame:
    """Stable user id from (ip, device, os) and device fingerprint from (device, os, app, channel)."""
    return source.select(
        "ip",
        "app",
        "device",
        "os",
        "channel",
        C.stable_user_id("ip", "device", "os").alias("user_id"),
        C.device_fingerprint("device", "os", "app", "channel").alias("device_fingerprint"),
    )


RAW_LOAD_COLUMNS = [
    "click_id", "ad_id", "ip_address", "device_type", "click_time", "referrer_url", "user_agent",
    "app", "os", "channel", "attributed_time", "is_attributed",
]

# click_id = load number * 2^40 + the row's position in its load.
LOAD_ID_SHIFT = 1 << 40


def ingest_clicks(source: DataFrame, load_number: int) -> DataFrame:
    """Source rows in the raw click layout, each with a new id unique across loads.

    Row positions are exact and dense: each row's partition offset (a small
    table with one row per input partition) plus its position inside the
    partition.  The input scan's partitioning is deterministic, so a retried
    task recomputes the same ids.
    """
    pos = F.monotonically_increasing_id()
    with_pos = source.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", pos)
    counts = with_pos.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    row_index = F.col("_off") + (F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    return with_pos.join(F.broadcast(offsets), "_pid").select(
        (F.lit(load_number).cast("bigint") * F.lit(LOAD_ID_SHIFT) + row_index).alias("click_id"),
        *ingest_columns(source.columns),
    )


def ingest_columns(supplied: list[str]) -> list:
    """Column rules of the raw click layout, shared by the batch and the streaming ingest.

    Ad, referrer and user agent are the log's own where it supplies them.  Columns
    that the layout lacks, such as identity fields, follow unchanged.
    """
    def own(name: str):
        return F.col(name) if name in supplied else F.lit(None).cast("string").alias(name)

    return [
        own("ad_id"),
        C.int_to_ipv4("ip").alias("ip_address"),
        F.col("device").cast("string").alias("device_type"),
        parse_event_time("click_time").alias("click_time"),
        own("referrer_url"),
        own("user_agent"),
        "app",
        "os",
        "channel",
        parse_event_time("attributed_time").alias("attributed_time"),
        "is_attributed",
        *[c for c in supplied if c not in (*RAW_LOAD_COLUMNS, "ip", "device")],
    ]


def shared_identifiers(
    enriched: DataFrame,
    min_users_per_ip: int = 20,
    min_users_per_fingerprint: int = 10,
    min_devices_per_email: int = 3,
) -> DataFrame:
    """Identifiers shared by too many identities: IPs and fingerprints with many users,
    e-mails on many devices."""
    def hubs(kind: str, key, member: str, minimum: int) -> DataFrame:
        rows = enriched.select(key.alias("hub_value"), F.col(member).alias("_m")).filter(
            F.col("hub_value").isNotNull() & F.col("_m").isNotNull()
        )
        return (
            rows.groupBy("hub_value")
            .agg(F.count_distinct("_m").alias("members"), F.count("*").alias("rows"))
            .filter(F.col("members") >= minimum)
            .select(F.lit(kind).alias("hub_kind"), "hub_value", "members", "rows")
        )

    return (
        hubs("ip", F.col("ip").cast("string"), "user_id", min_users_per_ip)
        .unionByName(hubs("fingerprint", F.col("device_fingerprint"), "user_id", min_users_per_fingerprint))
        .unionByName(hubs("email", F.col("email"), "device_fingerprint", min_devices_per_email))
    )


def email_country_hops(enriched: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """E-mails whose consecutive clicks change country within ``within_seconds``.

    Consecutive rows are found per (e-mail, time slot of ``within`` width);
    the rows of the previous slot are copied in as context, since a row more
    than ``within`` before can never form a hop.  A heavily shared e-mail is
    thus spread over many window partitions.
    """
    slot_us = within_seconds * 1_000_000
    rows = enriched.select(
        "email",
        F.upper(F.trim("country")).alias("country"),
        parse_event_time("click_time", STRICT_TIME_FORMAT).alias("t"),
    ).filter(F.col("email").isNotNull() & F.col("country").isNotNull() & F.col("t").isNotNull())
    micros = F.unix_micros("t")
    slot = F.floor(micros / F.lit(slot_us)).cast("bigint")
    spread = rows.select(
        "email", "country", "t", micros.alias("_us"), slot.alias("_own"), F.explode(F.array(slot, slot + 1)).alias("_slot")
    )
    w = Window.partitionBy("email", "_slot").orderBy("_us", "country")
    paired = spread.withColumn("_prev_us", F.lag("_us").over(w)).withColumn("_prev_c", F.lag("country").over(w))
    hops = paired.filter(
        (F.col("_slot") == F.col("_own"))
        & F.col("_prev_us").isNotNull()
        & (F.col("_prev_c") != F.col("country"))
        & (F.col("_us") - F.col("_prev_us") <= F.lit(slot_us))
    )
    per_email = hops.groupBy("email").agg(F.count("*").alias("hops"), F.min("t").alias("first_hop_time"))
    countries = rows.groupBy("email").agg(F.count_distinct("country").alias("countries"))
    return per_email.join(countries, "email", "inner").select("email", "hops", "first_hop_time", "countries")


def ring_summary(enriched: DataFrame) -> DataFrame:
    """Rows and distinct rings with ``fraud_cluster_id > 0``."""
    ring = F.col("fraud_cluster_id") > 0
    return enriched.agg(
        F.count_if(ring).alias("ring_rows"),
        F.count_distinct(F.when(ring, F.col("fraud_cluster_id"))).alias("rings"),
    )


def email_alias_groups(emails: DataFrame) -> DataFrame:
    """Canonical addresses with two or more distinct spellings, and their rows."""
    spelled = emails.select(F.lower(C.strip_ws("email")).alias("spelling")).withColumn(
        "canonical", C.canonical_email("spelling")
    ).filter(F.col("canonical").isNotNull())
    return (
        spelled.groupBy("canonical")
        .agg(F.count_distinct("spelling").alias("variants"), F.count("*").alias("rows"))
        .filter(F.col("variants") >= 2)
    )


def entity_edges(enriched: DataFrame) -> DataFrame:
    """IP-email, IP-device, email-campaign and device-app edges with the rows behind each."""
    ip = F.concat(F.lit("ip:"), F.col("ip").cast("string"))
    email = F.concat(F.lit("email:"), F.col("email"))
    device = F.concat(F.lit("device:"), F.col("device_fingerprint"))
    campaign = F.concat(F.lit("campaign:"), F.col("ad_id"))
    app = F.concat(F.lit("app:"), F.col("app").cast("string"))

    def edge(a, b, kind):
        return F.struct(a.alias("src"), b.alias("dst"), F.lit(kind).alias("kind"))

    exploded = enriched.select(
        F.explode(
            F.array(
                edge(ip, email, "ip_email"),
                edge(ip, device, "ip_device"),
                edge(email, campaign, "email_campaign"),
                edge(device, app, "device_app"),
            )
        ).alias("e")
    ).select("e.*")
    return (
        exploded.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst", "kind")
        .agg(F.count("*").alias("weight"))
    )


def ring_scores(communities: DataFrame, enriched: DataFrame) -> DataFrame:
    """How well each community's IP nodes match the labelled fraud rings.

    An IP's ring is the largest ``fraud_cluster_id`` on its rows (0 = none).
    Per community: IP nodes, ring IPs, the dominant ring (most IPs, ties to
    the smaller id), purity (its share of the ring IPs) and recall (its share
    of all IPs of that ring).  Every step is a grouped aggregate or a join on
    one-row-per-key tables.
    """
    ip_ring = enriched.groupBy(F.concat(F.lit("ip:"), F.col("ip").cast("string")).alias("node")).agg(
        F.max("fraud_cluster_id").alias("ring")
    )
    nodes = communities.select("node", "community").join(ip_ring, "node", "inner")
    per_comm = nodes.groupBy("community").agg(
        F.count("*").alias("ip_nodes"), F.count_if(F.col("ring") > 0).alias("ring_ips")
    )
    per_pair = nodes.filter(F.col("ring") > 0).groupBy("community", "ring").agg(F.count("*").alias("n"))
    top = per_pair.groupBy("community").agg(F.max(F.struct("n", (-F.col("ring")).alias("neg"))).alias("t")).select(
        "community", (-F.col("t.neg")).alias("top_ring"), F.col("t.n").alias("top_ring_ips")
    )
    ring_size = ip_ring.filter(F.col("ring") > 0).groupBy(F.col("ring").alias("top_ring")).agg(F.count("*").alias("_size"))
    return (
        per_comm.join(top, "community", "left")
        .join(ring_size, "top_ring", "left")
        .select(
            "community", "ip_nodes", "ring_ips", "top_ring",
            F.coalesce("top_ring_ips", F.lit(0)).alias("top_ring_ips"),
            F.when(F.col("ring_ips") > 0, F.col("top_ring_ips") / F.col("ring_ips")).alias("purity"),
            (F.col("top_ring_ips") / F.col("_size")).alias("ring_recall"),
        )
    )


DETECTORS = ["ip_hub", "fingerprint_hub", "email_hub", "country_hop", "email_alias", "any"]


def detector_scorecard(enriched: DataFrame, hubs: DataFrame, hops: DataFrame, aliases: DataFrame) -> DataFrame:
    """Precision, recall and rings found of each identity detector, and of all together, against the fraud labels.

    ``hubs``, ``hops`` and ``aliases`` are the detectors' own results; each has a
    value once, so the joins keep one row per click.
    """
    def listed(found: DataFrame, value: str, key: str, name: str) -> DataFrame:
        return found.select(F.col(value).alias(key), F.lit(name).alias(f"_{name}"))

    rows = enriched.select(
        F.col("ip").cast("string").alias("ip"),
        "device_fingerprint",
        "email",
        C.canonical_email(F.lower(C.strip_ws("email"))).alias("canonical"),
        F.coalesce("is_synthetic_fraud", F.lit(False)).alias("fraud"),
        F.when(F.col("fraud_cluster_id") > 0, F.col("fraud_cluster_id")).alias("ring"),
    )
    kinds = {"ip": ("ip", "ip_hub"), "fingerprint": ("device_fingerprint", "fingerprint_hub"), "email": ("email", "email_hub")}
    for kind, (key, name) in kinds.items():
        rows = rows.join(listed(hubs.where(F.col("hub_kind") == kind), "hub_value", key, name), key, "left")
    rows = rows.join(listed(hops, "email", "email", "country_hop"), "email", "left")
    rows = rows.join(listed(aliases, "canonical", "canonical", "email_alias"), "canonical", "left")

    names = F.array_compact(F.array(*[F.col(f"_{name}") for name in DETECTORS[:-1]]))
    names = F.when(F.size(names) > 0, F.array_append(names, F.lit("any"))).otherwise(names)
    flagged = rows.select("fraud", "ring", F.explode(names).alias("detector")).groupBy("detector").agg(
        F.count("*").alias("flagged_rows"), F.count_if("fraud").alias("fraud_rows"), F.count_distinct("ring").alias("rings_found")
    )
    total = enriched.agg(F.count_if("is_synthetic_fraud").alias("_all"))
    every = enriched.sparkSession.createDataFrame([(name,) for name in DETECTORS], "detector STRING")
    scores = every.join(flagged, "detector", "left").crossJoin(total).fillna(0, subset=["flagged_rows", "fraud_rows", "rings_found"])
    return scores.select(
        "detector",
        "flagged_rows",
        "fraud_rows",
        F.when(F.col("flagged_rows") > 0, F.col("fraud_rows") / F.col("flagged_rows")).alias("precision"),
        F.when(F.col("_all") > 0, F.col("fraud_rows") / F.col("_all")).alias("recall"),
        "rings_found",
    )
