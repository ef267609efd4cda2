"""What goes with success: single factors compared on unseen campaigns, and progress of live ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.bands import DURATION_RANGE, duration_bucket, goal_bucket
from crowdlens.functions.numeric import pct
from crowdlens.functions.text import main_category
from crowdlens.functions.timeparts import utc_timestamp
from crowdlens.plans.updates import SHARD_SNAPSHOT_TIME
from crowdlens.schema import FINAL_STATES

#: One campaign in so many is held out.
HELD_OUT = 5


def factor_levels() -> dict:
    """The level of a staged campaign under each factor; NULL is a level of its own."""
    days = F.col("campaign_duration_days")
    return {
        "category": F.col("main_category"),
        "country": F.col("country_code"),
        "staff_pick": F.col("is_staff_pick").cast("string"),
        "goal": F.when(F.col("goal_usd").isNotNull(), goal_bucket(F.col("goal_usd"))),
        "duration": F.when(days.between(*DURATION_RANGE), duration_bucket(days)),
    }


def success_factor_ranking(staged: DataFrame) -> DataFrame:
    """Rank the factors by how well each alone predicts the outcome of campaigns held out from the rest.

    A prediction is the success share of the training campaigns on the same level, or of all of them
    where the level has none.  ``error`` is the mean squared difference from the outcome, ``skill``
    the part of the error that knowing the factor saves.  All of it follows from counts per level,
    so the staged rows are read and aggregated once.
    """
    levels = F.array(*[F.struct(F.lit(name).alias("factor"), level.alias("level")) for name, level in factor_levels().items()])
    held = F.col("campaign_id") % HELD_OUT == 0
    rows = staged.select(held.alias("held"), "is_successful", F.inline(levels))
    count = lambda *tests: F.count_if(F.expr(" and ".join(tests))).cast("double")
    counts = rows.groupBy("factor", "level").agg(
        count("not held").alias("n"), count("not held", "is_successful").alias("won"),
        count("held").alias("held"), count("held", "is_successful").alias("held_won"),
    )
    whole = Window.partitionBy("factor")
    overall = F.try_divide(F.sum("won").over(whole), F.sum("n").over(whole))
    counts = counts.withColumn("overall", overall).withColumn("share", F.coalesce(F.try_divide("won", "n"), "overall"))
    squares = lambda p: F.sum(F.col("held_won") * (1 - F.col(p)) ** 2 + (F.col("held") - F.col("held_won")) * F.col(p) ** 2)
    errors = counts.groupBy("factor").agg(F.try_divide(squares("share"), F.sum("held")).alias("error"), F.try_divide(squares("overall"), F.sum("held")).alias("base"))
    skill = errors.withColumn("skill", 1 - F.try_divide("error", "base"))
    rank = F.row_number().over(Window.orderBy(F.col("skill").desc_nulls_last(), "factor"))
    return skill.select("factor", rank.cast("int").alias("rank"), "error", "skill")


def success_by_progress(raw: DataFrame, updates: DataFrame, snapshot_time: dt.datetime = SHARD_SNAPSHOT_TIME) -> DataFrame:
    """How often live campaigns succeed in the end, by the quarter of their time and of their goal they had reached.

    Each observation of a campaign, in the shards or the feed, is joined with the campaign's latest
    final state by a window, so rows are shuffled once by id.  A campaign counts once per pair of
    quarters; ``funded_quarter`` 5 means that the goal was met.
    """
    columns = ["id", "state", "goal", "pledged", "launched_at", "deadline"]
    seen = raw.filter("id is not null").select(*columns, F.lit(snapshot_time).cast("timestamp").alias("at"), F.lit(0).alias("src"))
    seen = seen.unionByName(updates.select(*columns, F.col("scraped_at").cast("timestamp").alias("at"), F.lit(1).alias("src")))
    final = F.max(F.when(F.col("state").isin(0, 1), F.struct("at", "src", "state"))).over(Window.partitionBy("id"))
    micros, second = F.unix_micros("at"), F.lit(1_000_000)
    live = seen.withColumn("outcome", final["state"]).filter(
        (F.col("state") == 2) & F.col("outcome").isNotNull() & (F.col("goal") > 0) & (F.col("pledged") >= 0) & ~F.isnan("goal") & ~F.isnan("pledged")
        & (micros >= F.col("launched_at") * second) & (micros < F.col("deadline") * second)
    )
    passed, whole = micros - F.col("launched_at") * second, (F.col("deadline") - F.col("launched_at")) * second
    reached = lambda part, of: sum((F.when(part * 4 >= of * k, 1).otherwise(0) for k in (1, 2, 3)), F.lit(1))
    funded = F.when(F.col("pledged") >= F.col("goal"), 5).otherwise(reached(F.col("pledged"), F.col("goal")))
    pairs = live.select("id", "outcome", reached(passed, whole).cast("int").alias("elapsed_quarter"), funded.cast("int").alias("funded_quarter")).distinct()
    counted = pairs.groupBy("elapsed_quarter", "funded_quarter").agg(F.count("*").alias("campaigns"), F.count_if(F.col("outcome") == 1).alias("successful_campaigns"))
    return counted.withColumn("success_rate_pct", pct(F.col("successful_campaigns"), F.col("campaigns")))


def competition_at_launch(raw: DataFrame) -> DataFrame:
    """Success of finished campaigns by how many others of their category ran when they were launched.

    A campaign runs from its launch until just before its deadline.  Each category's campaigns are
    dealt into quarters by their number of rivals; equal numbers share a quarter.  Starts and ends
    are summed per second first, then running totals are taken within each day and over the days,
    so no task orders all campaigns of a large category.
    """
    launch, deadline = F.col("launched_at"), F.col("deadline")
    runs = F.coalesce(deadline > launch, F.lit(False))
    counted = F.coalesce(F.col("state").isin(*FINAL_STATES) & utc_timestamp(launch).isNotNull(), F.lit(False))
    rows = raw.filter("id is not null").select(
        main_category(F.col("category")).alias("main_category"), "launched_at", "deadline", runs.alias("runs"), counted.alias("counted"), (F.col("state") == 1).alias("won")
    )
    event = lambda at, change, counted: F.struct(F.col(at).cast("long").alias("at"), F.lit(change).alias("change"), counted.alias("counts"))
    events = F.array(event("launched_at", 1, F.col("counted")), event("deadline", -1, F.lit(False)))
    events = rows.filter("main_category is not null").select("main_category", "runs", "won", F.inline(events)).filter("runs or counts")
    steps = events.groupBy("main_category", F.floor(F.col("at") / 86_400).alias("day"), "at").agg(
        F.sum(F.when(F.col("runs"), F.col("change")).otherwise(0)).alias("change"),
        *[F.count_if(F.expr(f"counts and {test}")).alias(name) for name, test in {"n1": "runs", "won1": "runs and won", "n0": "not runs", "won0": "not runs and won"}.items()],
    ).checkpoint()

    earlier = Window.partitionBy("main_category").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("main_category", "day").agg(F.sum("change").alias("change"))
    days = days.select("main_category", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("main_category", "day").orderBy("at"))
    running = steps.filter("day is not null").withColumn("so_far", so_far).join(days, ["main_category", "day"]).withColumn("running", F.col("before") + F.col("so_far"))
    launched = F.expr("inline(array(struct(running - 1 as rivals, n1 as n, won1 as won), struct(running as rivals, n0 as n, won0 as won)))")
    rivals = running.select("main_category", launched).filter("n > 0").groupBy("main_category", "rivals").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))

    category = Window.partitionBy("main_category")
    fewer = F.coalesce(F.sum("n").over(category.orderBy("rivals").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quarters = rivals.withColumn("fewer", fewer).withColumn("all", F.sum("n").over(category)).withColumn("crowding_quarter", F.expr("cast(1 + (4 * fewer) div all as int)"))
    out = quarters.groupBy("main_category", "crowding_quarter").agg(
        F.min("rivals").alias("min_rivals"), F.max("rivals").alias("max_rivals"), F.sum("n").alias("campaigns"), F.sum("won").alias("successful_campaigns")
    )
    return out.withColumn("success_rate_pct", pct(F.col("successful_campaigns"), F.col("campaigns")))


#: A run of letters, marks and decimal digits that holds more than marks.
WORD = r"\p{M}*+[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*+"


def pitch_word_success(staged: DataFrame, min_campaigns: int = 10) -> DataFrame:
    """How often campaigns with a word in name or blurb succeed, against what their categories suggest.

    A word counts once per campaign.  ``expected_successes`` adds up the success share of each such
    campaign's category; a ``lift`` above 1 means that the word goes with success.  Campaigns are
    counted per word and category before the shares are joined, so frequent words stay small.
    """
    found = F.regexp_extract_all(F.concat_ws("\n", "campaign_name", "campaign_blurb"), F.lit(WORD), F.lit(0))
    words = F.explode(F.array_distinct(F.transform(found, F.lower)))
    won = F.count_if("is_successful")
    counts = staged.select("main_category", "is_successful", words.alias("word")).groupBy("word", "main_category").agg(F.count("*").alias("n"), won.alias("won"))
    shares = staged.groupBy(F.col("main_category").alias("of")).agg((won / F.count("*")).alias("share"))
    joined = counts.join(shares, F.col("main_category").eqNullSafe(F.col("of")))
    out = joined.groupBy("word").agg(F.sum("n").alias("campaigns"), F.sum("won").alias("successful_campaigns"), F.sum(F.col("n") * F.col("share")).alias("expected_successes"))
    return out.filter(F.col("campaigns") >= min_campaigns).withColumn("lift", F.try_divide("successful_campaigns", "expected_successes"))
