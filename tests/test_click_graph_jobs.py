"""Graph and clustering jobs against plain Python versions on small random inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from clickguard.operators import density, linkage, rings
from clickguard.plans import jobs
from clickguard.plans.context import JobContext
from clickguard.sources.scratch import stored
from clickguard.sources.store import list_names, read_text
from clickguard.sources.tables import read_table


def random_edges(rng: random.Random, ips: int, ads: int, n: int) -> set[tuple[str, str]]:
    return {(f"ip:{rng.randrange(ips)}", f"ad:{rng.randrange(ads)}") for _ in range(n)}


def components_of(edges) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for a, b in edges:
        whole = found.get(a, {a}) | found.get(b, {b})
        found.update(dict.fromkeys(whole, whole))
    return found


def core_of(edges) -> dict[str, int]:
    around = defaultdict(set)
    for a, b in edges:
        around[a].add(b), around[b].add(a)
    cores, k = {}, 0
    while around:
        weak = [v for v in around if len(around[v]) <= k]
        k += not weak
        for v in weak:
            cores[v] = k
            for u in around.pop(v):
                if u in around:
                    around[u].discard(v)
    return cores


def clusters_of(rows: list[tuple[int, float, float]], eps: float, min_points: int) -> dict[int, tuple[int, bool]]:
    """DBSCAN by looking at all pairs."""
    scaled = []
    for column in list(zip(*rows))[1:]:
        mean = sum(column) / len(column)
        deviation = math.sqrt(sum((x - mean) ** 2 for x in column) / len(column))
        scaled.append([(x - mean) / deviation if deviation else 0.0 for x in column])
    near = {r[0]: {s[0] for s, q in zip(rows, zip(*scaled)) if math.dist(p, q) <= eps} for r, p in zip(rows, zip(*scaled))}
    core, cluster, number = {k for k in near if len(near[k]) >= min_points}, {}, 0
    for k in sorted(core):
        if k not in cluster:
            reached = [k]
            while reached:
                at = reached.pop()
                if at not in cluster:
                    cluster[at] = number
                    reached += near[at] & core
            number += 1
    return {k: (cluster.get(k, min((cluster[o] for o in near[k] & core), default=-1)), k in core) for k in near}


@pytest.mark.parametrize("seed", [1, 2])
def test_density_clusters_equal_a_look_at_all_pairs(spark, seed):
    rng = random.Random(seed)
    centres = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(7)]
    rows = [(i, *(c + rng.gauss(0, 0.8) for c in rng.choice(centres)), 4.0) for i in range(180)]
    rows += [(180 + i, rng.uniform(-12, 12), rng.uniform(-12, 12), 4.0) for i in range(40)] + [(220 + i, 1.0, 1.0, 4.0) for i in range(6)]
    points = spark.createDataFrame(rows, "id long, x double, y double, same double").repartition(3)
    found = density.density_clusters(points, ["id"], ["x", "y", "same"], eps=0.25, min_points=4)
    assert {r.id: (r.cluster, r.is_core) for r in found.collect()} == clusters_of(rows, 0.25, 4)


def test_lockstep_pairs_equal_a_look_at_all_pairs(spark):
    rng = random.Random(4)
    day = dt.date(2026, 3, 1)
    slots = {ip: {(f"AD{rng.randrange(9)}", day + dt.timedelta(rng.randrange(3))) for _ in range(rng.randrange(1, 9))} for ip in range(40)}
    for ip in range(40, 60):  # machines that copy another one, some with a click more
        slots[ip] = slots[ip - 40] | ({("AD99", day)} if ip % 2 else set())
    clicks = [(ip, ad, f"{on} 0{rng.randrange(9)}:00:00") for ip, own in slots.items() for ad, on in own for _ in range(2)]
    rows = spark.createDataFrame(clicks + [(1, "AD1", "NaT"), (2, None, f"{day} 01:00:00")], "ip long, ad_id string, click_time string")
    found = {(r.ip_a, r.ip_b): (r.shared, round(r.similarity, 9)) for r in rings.lockstep_ips(rows).collect()}
    wanted = {}
    for a in slots:
        for b in slots:
            shared = len(slots[a] & slots[b])
            if a < b and shared >= 3 and shared / len(slots[a] | slots[b]) >= 0.3:
                wanted[a, b] = shared, round(shared / len(slots[a] | slots[b]), 9)
    assert found.items() <= wanted.items()
    assert len(found) >= 0.95 * len(wanted) > 20


def test_no_lockstep_pair_is_missed(spark):
    """1,500 pairs that are just alike enough, one with long histories, and one of a long and a short one."""
    day = dt.date(2026, 1, 1)
    days = {2 * k: ("AD", k, range(3)) for k in range(1500)} | {2 * k + 1: ("AD", k, range(10)) for k in range(1500)}
    days |= {9000: ("LONG", 0, range(100)), 9001: ("LONG", 0, range(40, 130)), 9002: ("LONG", 1, range(80)), 9003: ("LONG", 1, range(30))}
    clicks = [(ip, f"{name}{k}", f"{day + dt.timedelta(n)} 01:00:00") for ip, (name, k, on) in days.items() for n in on]
    found = {(r.ip_a, r.ip_b, r.shared) for r in rings.lockstep_ips(spark.createDataFrame(clicks, "ip long, ad_id string, click_time string")).collect()}
    assert found == {(2 * k, 2 * k + 1, 3) for k in range(1500)} | {(9000, 9001, 60), (9002, 9003, 30)}


def test_ring_risk_equals_a_long_walk(spark, out_dir):
    rng = random.Random(6)
    edges = [(a, b, rng.randrange(1, 5)) for a, b in sorted(random_edges(rng, 12, 8, 30))] + [("far", "away", 1)]
    known = ["ip:1", "ip:2", "not in the graph"]
    rows = spark.createDataFrame(edges, "src string, dst string, weight long")
    nodes = spark.createDataFrame([(k,) for k in known], "node string")
    total = defaultdict(int)
    for a, b, w in edges:
        total[a] += w
        total[b] += w
    starts = {v: 0.5 if v in known else 0.0 for v in total}
    risk = dict(starts)
    for _ in range(300):
        moved = defaultdict(float)
        for a, b, w in edges:
            moved[b] += risk[a] * w / total[a]
            moved[a] += risk[b] * w / total[b]
        risk = {v: 0.85 * moved[v] + 0.15 * starts[v] for v in total}
    for _ in range(2):  # the second run reads the stored rounds
        found = rings.spread_risk(rows, nodes, f"{out_dir}/risk").collect()
        assert {r.node: r.risk for r in found} == pytest.approx(risk, abs=1e-8)
        assert {r.node: r.lift for r in found} == pytest.approx({v: risk[v] * sum(total.values()) / total[v] for v in total}, abs=1e-6)
    nobody = rings.spread_risk(rows, nodes.limit(0), f"{out_dir}/none").collect()
    assert {(r.is_known, r.risk, r.lift) for r in nobody} == {(False, 0.0, 0.0)}


def test_ring_risk_where_nodes_stand_on_both_sides(spark, out_dir):
    """A triangle with a tail; its known node is reached from either side of an edge."""
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 3)]
    links = np.zeros((4, 4))
    for u, v, w in edges:
        i, j = "abcd".index(u), "abcd".index(v)
        links[i, j] += w
        links[j, i] += w
    risk = np.linalg.solve(np.eye(4) - 0.5 * links / links.sum(0), 0.5 * np.eye(4)[3])
    rows, known = spark.createDataFrame(edges, "src string, dst string, weight long"), spark.createDataFrame([("d",)], "node string")
    found = rings.spread_risk(rows, known, out_dir, restart=0.5)
    assert {r.node: r.risk for r in found.collect()} == pytest.approx(dict(zip("abcd", risk)), abs=1e-8)


def test_ring_risk_moves_values_instead_of_links(spark, out_dir):
    """A round stores values of the IPs alone, not of the many e-mails between them."""
    edges = spark.range(2000).selectExpr("concat('ip:', id % 10) as src", "concat('email:', id) as dst", "1L as weight")
    found = rings.spread_risk(edges, spark.createDataFrame([("ip:1",)], "node string"), out_dir, restart=0.5)
    assert found.count() == 2010
    last = max(n for n in list_names(spark, f"{out_dir}/walk") if n.endswith(".json"))
    assert spark.read.parquet(json.loads(read_text(spark, f"{out_dir}/walk/{last}"))["values"]).count() == 10


def test_linked_users_are_those_of_the_rings(spark, sf_mid, out_dir):
    """The ring labels, which the job must not see, confirm most of its pairs."""
    found = jobs.link_user_identities(spark, sf_mid, out=out_dir)
    links = {(r.user_a, r.user_b) for r in found.collect()}
    rings_of = read_table(spark, sf_mid, "enriched_clicks").where("fraud_cluster_id > 0").select("fraud_cluster_id", "user_id").distinct().collect()
    groups = defaultdict(set)
    for r in rings_of:
        groups[r.fraud_cluster_id].add(r.user_id)
    ring_pairs = {(a, b) for users in groups.values() for a in users for b in users if a < b}
    assert len(links & ring_pairs) >= 0.8 * max(len(links), len(ring_pairs)) > 0
    store = JobContext(spark, sf_mid, out_dir).store
    persons = {r.user_id: r.person for r in store.read("graph", "persons").collect()}
    assert all(persons[a] == persons[b] for a, b in links) and len(persons) == len({u for pair in links for u in pair})
    weights = {(r.field, r.level): r.same / r.different for r in store.read("graph", "identity_weights").collect()}
    assert max(w for (field, level), w in weights.items() if field == "ip" and level > 0) < max(w for (field, _), w in weights.items() if field == "fingerprint")


def test_users_without_a_shared_identifier_are_not_compared(spark):
    rows = [("a", "x@b.test", "f1", 1, "de"), ("b", "x+1@b.test", "f2", 2, " DE"), ("c", "z@b.test", None, 3, "DE"), ("d", None, None, None, None), (None, "x@b.test", "f1", 1, "DE")]
    log = spark.createDataFrame(rows, "user_id string, email string, device_fingerprint string, ip long, country string")
    assert [tuple(r) for r in linkage.compared_users(log).collect()] == [("a", "b", 1, 0, 0, 1)]
    assert linkage.learned_weights(linkage.compared_users(log.limit(0)), 0) == []
