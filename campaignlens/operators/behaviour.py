"""Customer segments by behaviour: k-means over how customers respond and buy.

Features are whole numbers and every sum is exact, so the segments do not depend
on the order or the partitioning of the rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.money import MONEY_PLACES, money_units
from campaignlens.operators.grouping import dealt_by
from campaignlens.session import materialize

FEATURES = ("received", "clicked", "transactions", "net_revenue")
#: Whole units that logarithms and standard deviations are counted in.
LOG_UNITS, UNITS = 2**20, 2**16
#: The starting centres are sought among this many steps per feature, so at most 16**4 rows reach the driver.
STEPS = 16


def behaviour_facts(customers: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Campaigns received and clicked, transactions and net revenue of every distinct customer id."""
    events = dealt_by(events.select("customer_id", "campaign_id", "clicked"), "customer_id", "campaign_id")
    campaigns = events.groupBy("customer_id", "campaign_id").agg(F.max(F.col("clicked").cast("int")).alias("clicked"))
    transactions = dealt_by(transactions.select("customer_id", "transaction_id", "net_amount"), "customer_id", "transaction_id")
    sales = transactions.groupBy("customer_id", "transaction_id").agg(F.sum(money_units("net_amount")).alias("cents"))
    none = F.lit(0).cast("long")
    rows = dealt_by(customers.select("customer_id"), "customer_id").select("customer_id", F.lit(True).alias("known"), *[none.alias(c) for c in (*FEATURES[:3], "cents")])
    rows = rows.unionByName(campaigns.select("customer_id", F.lit(1).alias("received"), "clicked"), allowMissingColumns=True)
    rows = rows.unionByName(sales.select("customer_id", F.lit(1).alias("transactions"), "cents"), allowMissingColumns=True)
    return rows.groupBy("customer_id").agg(
        F.max("known").alias("known"), *[F.sum(c).alias(c) for c in (*FEATURES[:3], "cents")]).where("known").select(
        "customer_id", *FEATURES[:3], (F.col("cents") / float(10 ** MONEY_PLACES)).alias("net_revenue"))


def scaled_features(facts: DataFrame) -> list[Column]:
    """Each feature's logarithm at mean 0 and standard deviation 1, in whole units; 0 where it is constant."""
    logs = [F.round(F.log1p(F.greatest(F.col(c), F.lit(0))) * LOG_UNITS).cast("long") for c in FEATURES]
    sums = facts.agg(F.count("*"), *[F.sum(x) for x in logs], *[F.sum(x.cast("decimal(19,0)") * x) for x in logs]).first()
    count, scaled = sums[0], []
    for x, total, squares in zip(logs, sums[1:5], sums[5:]):
        variance = (count * int(squares) - total**2) / count**2 if count else 0
        scaled.append(F.round((x - total / count) * (UNITS / math.sqrt(variance))).cast("long") if variance else F.lit(0).cast("long"))
    return scaled


def starting_centres(points: DataFrame, k: int, tries: int = 10) -> list[list[int]]:
    """Centres for the first turn, from k-means over a summary of the points with at most ``STEPS`` steps per feature."""
    edges = points.agg(*[f(c) for c in FEATURES for f in (F.min, F.max)]).first()
    steps = [F.floor((F.col(c) - low) * STEPS / (high - low + 1)).alias(f"step_{c}")
             for c, low, high in zip(FEATURES, edges[::2], edges[1::2])]
    summary = points.groupBy(*steps).agg(F.sum("rows").alias("rows"), *[F.sum(F.col(c) * F.col("rows")).alias(c) for c in FEATURES])
    cells = np.array(sorted(tuple(r)[4:] for r in summary.collect()), dtype=float)
    weights, places = cells[:, 0], cells[:, 1:] / cells[:, :1]
    draw, best = np.random.default_rng(1), (math.inf, places[:1])
    for _ in range(tries):
        centres = places[[draw.choice(len(places), p=weights / weights.sum())]]
        while len(centres) < min(k, len(places)):
            cost = weights * ((places[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, places[draw.choice(len(places), p=cost / cost.sum())]])
        for _ in range(30):
            nearest = ((places[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([np.average(places[nearest == i], axis=0, weights=weights[nearest == i])
                                if (nearest == i).any() else centre for i, centre in enumerate(centres)])
        cost = (weights * ((places[:, None] - centres) ** 2).sum(axis=2).min(axis=1)).sum()
        best = min(best, (cost, centres), key=lambda found: found[0])
    centres = [[round(x) for x in centre] for centre in best[1]]
    return centres + centres[:1] * (k - len(centres))


def nearest(centres: list[list[int]]) -> Column:
    """Squared distance to the nearest centre and its number; the smaller number wins a tie."""
    return F.array_min(F.array(*[F.struct(
        sum(((F.col(c) - x) * (F.col(c) - x) for c, x in zip(FEATURES, centre)), F.lit(0).cast("long")).alias("distance"),
        F.lit(i).alias("number")) for i, centre in enumerate(centres)]))


def fitted_centres(points: DataFrame, k: int) -> list[list[int]]:
    """Centres whose nearest points stay with them, but for 1 in 10,000, once the centres move to their points' means."""
    centres, before = starting_centres(points, k), None
    while True:
        now = nearest(centres)
        moved = F.lit(True) if before is None else now["number"] != nearest(before)["number"]
        found = points.select("*", now.alias("now"), moved.alias("moved")).groupBy("now.number").agg(
            F.sum("rows").alias("rows"), F.sum(F.when(F.col("moved"), F.col("rows")).otherwise(0)).alias("moved"),
            F.max(F.struct("now.distance", *FEATURES)).alias("farthest"),
            *[F.sum(F.col(c) * F.col("rows")).alias(c) for c in FEATURES]).collect()
        farthest = max(r["farthest"] for r in found)
        empty = set(range(k)) - {r["number"] for r in found}
        if empty and farthest["distance"]:
            # A centre without points starts anew at the point that is worst served.
            before, centres = None, [*centres]
            centres[min(empty)] = list(farthest)[1:]
            continue
        if before and sum(r["moved"] for r in found) * 10_000 <= sum(r["rows"] for r in found):
            return before
        before, centres = centres, [*centres]
        for r in found:
            centres[r["number"]] = [round(r[c] / r["rows"]) for c in FEATURES]


def behaviour_segments(customers: DataFrame, events: DataFrame, transactions: DataFrame, k: int = 4) -> DataFrame:
    """Every customer with campaigns received and clicked, transactions, net revenue and ``segment``.

    Segments are numbered from 1 by mean net revenue, highest first.  Customers
    with equal figures share a segment.  Each turn reads only the distinct
    combinations of figures, with the number of customers behind them.
    """
    facts = materialize(behaviour_facts(customers, events, transactions), "behaviour")
    if facts.isEmpty():
        return facts.withColumn("segment", F.lit(None).cast("int"))
    scaled = [x.alias(c) for c, x in zip(FEATURES, scaled_features(facts))]
    points = materialize(facts.select(*scaled).groupBy(*FEATURES).agg(F.count("*").alias("rows")), "behaviour-points")
    number = nearest(fitted_centres(points, k))["number"]
    placed = materialize(facts.select(F.struct("*").alias("facts"), *scaled).select("facts.*", number.alias("number")), "behaviour-segments")
    means = placed.groupBy("number").agg((F.sum(money_units("net_revenue")) / F.count("*")).alias("mean")).collect()
    order = [r["number"] for r in sorted(means, key=lambda r: (-r["mean"], r["number"]))]
    return placed.withColumn("segment", F.array_position(F.array(*map(F.lit, order)), F.col("number")).cast("int")).drop("number")
