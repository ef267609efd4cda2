"""Live campaigns beside the finished ones of their category whose goals are nearest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.numeric import grid_units, pct, rounded_quotient
from crowdlens.plans.staging import staged_columns

#: Cells of goals per doubling of the goal; each is ordered in a task of its own.
CELLS_PER_DOUBLING = 64


def live_peer_benchmark(raw: DataFrame, staged: DataFrame, k: int = 100) -> DataFrame:
    """How the ``k`` finished campaigns nearest in USD goal fared, for each live campaign.

    Peers share the main category; equally near ones count from the smallest id on.  Live campaigns
    without a category or USD goal have no peers.

    Only the ``k`` smallest ids of one goal can be peers, so no goal keeps more.  What is left is
    numbered by category and goal, and cut into overlapping blocks of a bounded number of campaigns,
    such that one block holds all peers that a goal can have.
    """
    live = raw.filter("id is not null and state = 2").select(*staged_columns()).select("campaign_id", "main_category", "goal_usd")
    live = live.withColumn("cents", grid_units("goal_usd", 2))
    known = "main_category is not null and goal_usd is not null"
    same_goal = Window.partitionBy("main_category", "cents").orderBy("campaign_id")
    finished = staged.filter(known).select("main_category", grid_units("goal_usd", 2).alias("cents"), "campaign_id", "goal_usd", "is_successful", "pledged_usd")
    finished = finished.withColumn("nth", F.row_number().over(same_goal)).filter(F.col("nth") <= k).drop("nth")
    asked = live.filter(known).select("main_category", "cents").distinct()

    size = F.abs(F.col("cents")).cast("double") + 1
    cell = F.floor(F.signum(F.col("cents").cast("double")) * F.log2(size) * CELLS_PER_DOUBLING)
    both = finished.unionByName(asked, allowMissingColumns=True).withColumn("cell", cell)
    up_to = Window.partitionBy("main_category", "cell").orderBy("cents", F.col("campaign_id").asc_nulls_last())
    placed = both.withColumn("up_to", F.count("campaign_id").over(up_to.rowsBetween(Window.unboundedPreceding, 0))).checkpoint()
    earlier = Window.partitionBy("main_category").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("main_category", "cell").agg(F.count("campaign_id").alias("n"))
    cells = cells.select("main_category", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = placed.join(cells, ["main_category", "cell"]).withColumn("place", F.col("before") + F.col("up_to"))

    # The peers of a goal lie among the 2k campaigns up to it (the farthest goal may be cut) and the k after it.
    block = lambda place: F.floor(place / F.lit(3 * k))
    blocks = F.explode(F.sequence(block(F.greatest(F.col("place") - k - 1, F.lit(0))), block(F.col("place") + 2 * k)))
    peer = F.struct("campaign_id", "cents", "goal_usd", "is_successful", grid_units("pledged_usd", 2).alias("pledged"))
    held = placed.filter("campaign_id is not null").select("main_category", blocks.alias("block"), peer.alias("peer"))
    held = held.groupBy("main_category", "block").agg(F.collect_list("peer").alias("near"))
    goals = placed.filter("campaign_id is null").select("main_category", "cents", block(F.col("place")).alias("block"))
    by_distance = F.transform("near", lambda p: F.struct(F.abs(p["cents"] - F.col("cents")).alias("distance"), p["campaign_id"].alias("campaign_id"), p.alias("peer")))
    goals = goals.join(held, ["main_category", "block"]).select("main_category", "cents", F.slice(F.sort_array(by_distance), 1, k)["peer"].alias("near"))

    pledged = F.filter(F.col("near")["pledged"], lambda p: p.isNotNull())
    total = F.aggregate(pledged, F.lit(0).cast("decimal(38,0)"), lambda sum_, p: (sum_ + p).cast("decimal(38,0)"))
    figures = goals.select(
        "main_category", "cents", F.size("near").cast("long").alias("peers"),
        F.size(F.filter("near", lambda p: p["is_successful"])).cast("long").alias("successful_peers"),
        rounded_quotient(total, F.size(pledged), 2).alias("avg_pledged_usd"),
        F.array_min(F.col("near")["goal_usd"]).alias("min_peer_goal_usd"), F.array_max(F.col("near")["goal_usd"]).alias("max_peer_goal_usd"),
    )
    none = F.lit(0).cast("long")
    return live.join(figures, ["main_category", "cents"], "left").select(
        F.col("campaign_id").alias("id"), "goal_usd", F.coalesce("peers", none).alias("peers"), F.coalesce("successful_peers", none).alias("successful_peers"),
        pct(F.col("successful_peers"), F.col("peers")).alias("success_rate_pct"), "avg_pledged_usd", "min_peer_goal_usd", "max_peer_goal_usd",
    )
