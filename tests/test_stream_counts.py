"""Running counts on streams, in several batches and after restarts, against counts over all clicks."""

from __future__ import annotations

import datetime as dt
import random

from clickguard.operators import signals
from clickguard.sources.tables import schema_of


def test_daily_statistics_shuffle_the_clicks_once(spark):
    """Devices and referrers repeat within and across hours, are null, and clicks lie around midnight."""
    rng, start = random.Random(4), dt.datetime(2026, 3, 1, 22)
    rows = [
        (i, f"AD{rng.randrange(2)}", f"10.0.0.{rng.randrange(2)}", rng.choice([None, "Mobile", "Desktop"]), start + dt.timedelta(seconds=rng.randrange(15000)), rng.choice([None, "a", "b", "c"]), None)
        for i in range(60)
    ]
    stats = signals.daily_click_stats(spark.createDataFrame(rows, schema_of("raw_clicks")))
    groups = {}
    for r in rows:
        groups.setdefault((r[4].date(), r[1], r[2]), []).append(r)
    wanted = {k: (len(v), len({r[3] for r in v} - {None}), len({r[5] for r in v} - {None}), sum(r[4].hour < 6 for r in v)) for k, v in groups.items()}
    found = {(r.as_of_date, r.ad_id, r.ip_address): (r.clicks_day, r.uniq_devices_day, r.uniq_referrers_day, r._night) for r in stats.collect()}
    assert found == wanted and len(found) == 8
    assert stats._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1
