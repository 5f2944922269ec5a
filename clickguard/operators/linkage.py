"""Accounts behind which one person or script stands, by record linkage.

Two users are compared by the values they share.  How much an agreement says is
learned from the data (Fellegi and Sunter's model, fitted by expectation
maximisation): each field has a chance of agreeing for two accounts of one
person, and one for accounts of different people.  Agreements are told apart by
how many users hold the rarest shared value, so a rare value says more than a
common one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions import columns as C
from clickguard.sources.scratch import stored

IDENTIFIERS = ["email", "fingerprint", "ip"]
FIELDS = [*IDENTIFIERS, "country"]
PUBLIC = 200  # a value that more users hold, such as a gateway's IP, names nobody
ROUNDS = 200
WEIGHTS_SCHEMA = "field STRING, level INT, same DOUBLE, different DOUBLE, share DOUBLE"


def _values(enriched: DataFrame) -> DataFrame:
    """(user, field, value): every distinct value on a user's rows."""
    values = {
        "email": C.canonical_email("email"), "fingerprint": F.col("device_fingerprint"), "ip": F.col("ip").cast("string"),
        "country": F.nullif(F.upper(F.trim("country")), F.lit("")),
    }
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in values.items()])
    return enriched.where("user_id is not null").select(F.col("user_id").alias("user"), F.inline(pairs)).where("value is not null").distinct()


def compared_users(enriched: DataFrame, public: int = PUBLIC) -> DataFrame:
    """Pairs of users that share an identifier, with a level of agreement for each field.

    Level 0: no shared value; ``k``: the rarest shared value has 2^k to 2^(k+1) - 1
    holders.  For countries 1 is a shared one and -1 none known.
    """
    values = stored(_values(enriched))
    identifiers = values.where(F.col("field") != "country")
    shared = identifiers.groupBy("field", "value").agg(F.count("*").alias("holders")).where(F.col("holders").between(2, public))
    held = stored(identifiers.join(shared, ["field", "value"]))
    pairs = held.withColumnRenamed("user", "user_a").join(held.drop("holders").withColumnRenamed("user", "user_b"), ["field", "value"])
    rarest = [F.min(F.when(F.col("field") == f, F.col("holders"))).alias(f) for f in IDENTIFIERS]
    pairs = pairs.where("user_a < user_b").groupBy("user_a", "user_b").agg(*rarest)
    levels = [F.coalesce(F.floor(F.log2(F.col(f))), F.lit(0)).cast("int").alias(f) for f in IDENTIFIERS]
    countries = values.where("field = 'country'").groupBy("user").agg(F.collect_set("value").alias("seen"))
    a, b = countries.toDF("user_a", "in_a"), countries.toDF("user_b", "in_b")
    country = F.coalesce(F.arrays_overlap("in_a", "in_b").cast("int"), F.lit(-1)).alias("country")
    return pairs.join(a, "user_a", "left").join(b, "user_b", "left").select("user_a", "user_b", *levels, country)


def learned_weights(pairs: DataFrame, users: int) -> list[dict]:
    """The chance of each level for one person's accounts (``same``) and for others (``different``), and the share of matches.

    The data enter as counts of equal patterns, at most a few thousand rows.
    Pairs that share no identifier aren't listed; they count as different people.
    """
    rows = [list(r) for r in pairs.groupBy(*FIELDS).count().collect()]
    if not rows:
        return []
    patterns = np.array(rows, np.float64)
    counts, every = patterns[:, -1], max(users * (users - 1) / 2, 1.0)
    levels = [(i, level) for i in range(len(FIELDS)) for level in np.unique(patterns[:, i])]
    has = np.array([patterns[:, i] == level for i, level in levels])
    agrees = np.array([level > 0 for _, level in levels])
    identifier = np.array([i < len(IDENTIFIERS) for i, _ in levels])
    # At first, the more identifiers agree and the rarer the values, the likelier one person is behind both.
    match = 1 - np.prod([np.where(patterns[:, i] > 0, 1 / (1 + 4 / np.maximum(patterns[:, i], 1)), 1.0) for i in range(len(IDENTIFIERS))], axis=0)
    for _ in range(ROUNDS):
        total = (match * counts).sum()
        same = (has @ (match * counts) + 1e-3) / (total + 1e-2)
        listed = has @ ((1 - match) * counts)
        # Pairs that aren't listed agree on no identifier; their countries are taken to agree as in the others.
        others = np.where(identifier, every - total, max(((1 - match) * counts).sum(), 1e-9))
        different = np.where(identifier & ~agrees, 1.0, (listed + 1e-3) / (others + 1e-2))
        share = np.clip(total / every, 1e-12, 0.5)
        odds = np.log(share / (1 - share)) + (np.log(same) - np.log(different)) @ has
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return [
        {"field": FIELDS[i], "level": int(level), "same": float(s), "different": float(d), "share": float(share)}
        for (i, level), s, d in zip(levels, same, different)
    ]


def match_probability(weights: list[dict]):
    """The estimated probability that one person is behind both users of a compared pair."""
    odds = F.lit(float(np.log(weights[0]["share"] / (1 - weights[0]["share"]))) if weights else 0.0)
    for field in FIELDS:
        weight = F.lit(0.0)
        for w in (w for w in weights if w["field"] == field):
            weight = F.when(F.col(field) == w["level"], float(np.log(w["same"] / w["different"]))).otherwise(weight)
        odds = odds + weight
    return 1 / (1 + F.exp(-odds))
