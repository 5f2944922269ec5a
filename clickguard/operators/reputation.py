"""What earlier risk verdicts say about IPs: click reputation and the blocklist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ad_day_reputation(clicks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per ad and day, how its clicks' IPs were judged by the latest snapshot before that day.

    Each (IP, day) finds its verdict once, in a window that holds at most one IP's
    days; busy IPs then meet their clicks as counts per ad and day.
    """
    known = clicks.where("ad_id is not null and ip_address is not null and click_time is not null")
    counts = known.groupBy("ip_address", F.to_date("click_time").alias("as_of_date"), "ad_id").agg(F.count("*").alias("n"))
    verdict = F.struct("fraud_suspected", "fraud_risk_score")
    days = counts.select("ip_address", F.col("as_of_date").alias("day")).distinct()
    rows = snapshots.select("ip_address", F.col("snapshot_date").alias("day"), verdict.alias("verdict")).unionByName(
        days.withColumn("verdict", F.lit(None)), allowMissingColumns=True
    )
    # Snapshots of the same day don't count: they lie outside the range of dates before.
    earlier = Window.partitionBy("ip_address").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    judged = rows.withColumn("last", F.last("verdict", ignorenulls=True).over(earlier)).where("verdict is null and last is not null")
    judged = judged.select("ip_address", F.col("day").alias("as_of_date"), "last.*")
    found = counts.join(judged, ["ip_address", "as_of_date"], "left")
    score = F.col("fraud_risk_score")
    return found.groupBy("ad_id", "as_of_date").agg(
        F.sum("n").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("fraud_suspected").isNotNull(), F.col("n"))), F.lit(0)).alias("known_clicks"),
        F.coalesce(F.sum(F.when(F.col("fraud_suspected"), F.col("n"))), F.lit(0)).alias("suspected_clicks"),
        (F.sum(score * F.col("n")) / F.sum(F.when(score.isNotNull(), F.col("n")))).alias("avg_risk_score"),
    )


def blocklist(risk: DataFrame, snapshots: DataFrame, today: Column, is_valid: Column) -> DataFrame:
    """IPs to block and what changed since the last snapshot before ``today``.

    ``suspected_since`` is the first snapshot of the unbroken run of suspicion up
    to the last one.  ``is_valid`` leaves out texts that are no IP.
    """
    earlier = snapshots.where(F.col("snapshot_date") < today)
    # One row a day, the newest first.
    dates = earlier.select("snapshot_date").distinct().withColumn("number", F.row_number().over(Window.orderBy(F.desc("snapshot_date"))))
    suspected = earlier.where("fraud_suspected and ip_address is not null").select("ip_address", "snapshot_date").distinct()
    # In an unbroken run up to the newest snapshot, an IP's n-th newest day is the n-th newest of all.
    own = F.row_number().over(Window.partitionBy("ip_address").orderBy(F.desc("snapshot_date")))
    runs = suspected.withColumn("own", own).join(dates, "snapshot_date").where("own = number")
    before = runs.groupBy("ip_address").agg(F.min("snapshot_date").alias("since"))
    now = risk.where("ip_address is not null").select("ip_address", "fraud_risk_score", F.coalesce("fraud_suspected", F.lit(False)).alias("blocked"))
    both = now.join(before, "ip_address", "full").where("(blocked or since is not null)").where(is_valid)
    blocked = F.coalesce("blocked", F.lit(False))
    status = F.when(~blocked, "removed").when(F.col("since").isNull(), "added").otherwise("kept")
    return both.select("ip_address", status.alias("status"), F.coalesce("since", today).alias("suspected_since"), "fraud_risk_score")
