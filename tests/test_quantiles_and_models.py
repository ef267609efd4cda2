"""Approximate goal quantiles against a brute-force rank check, and the success model's quality."""

from collections import defaultdict

from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import model as ML
from crowdlens.plans.marts import with_goal_band

LEVELS = {"goal_p25": 0.25, "goal_p50": 0.5, "goal_p75": 0.75, "goal_p90": 0.9}


def test_goal_quantiles_within_one_percent_rank(spark, sf001):
    staged = jobs.staged(spark, sf001).filter(F.col("goal_usd").isNotNull())
    values = defaultdict(list)
    for r in with_goal_band(staged).select("goal_bucket", "goal_usd").collect():
        values[r.goal_bucket].append(r.goal_usd)
    for row in jobs.goal_quantiles_by_band(spark, sf001).collect():
        vals = sorted(values[row.goal_bucket])
        n = len(vals)
        assert row.total_campaigns == n
        prev = None
        for col, q in LEVELS.items():
            v = row[col]
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below + 1 - 0.01 * n <= q * n <= at_most + 0.01 * n
            assert prev is None or prev <= v
            prev = v


def test_success_model_beats_chance_on_held_out_ids(spark, data_root):
    scored = jobs.success_model_fit(spark, f"{data_root}/sf0.1").cache()
    assert scored.count() >= 1000
    assert ML.auc(scored) >= 0.68
    mean_p, share = scored.agg(F.avg("p_success"), F.avg(F.col("is_successful").cast("double"))).first()
    assert abs(mean_p - share) <= 0.03


def test_live_scores_rank_later_outcomes(spark, data_root):
    from crowdlens.operators.dedup import keep_first

    data = f"{data_root}/sf0.1"
    scores = jobs.live_campaign_scoring(spark, data)
    feed = jobs.updates(spark, data).withColumn("_age", -F.unix_micros("scraped_at"))
    latest = keep_first(feed, ["id"], ["_age"]).filter(F.col("state").isin(0, 1))
    judged = scores.join(latest.select("id", (F.col("state") == 1).alias("is_successful")), "id").cache()
    assert judged.count() >= 200
    assert ML.auc(judged) >= 0.65
    assert scores.filter((F.col("p_success") < 0) | (F.col("p_success") > 1)).count() == 0


def test_factor_effects_cover_every_factor_and_favour_staff_picks(spark, sf001):
    effects = jobs.success_factor_effects(spark, sf001).cache()
    factors = {r.factor for r in effects.select("factor").distinct().collect()}
    assert factors == {"category", "country", "staff_pick", "launch_month", "duration_band", "goal"}  # length enters once
    pick = effects.filter((F.col("factor") == "staff_pick") & (F.col("level") == "true")).first()
    assert pick is not None and pick.coefficient > 0 and pick.odds_ratio > 1
    assert effects.filter(F.col("odds_ratio") <= 0).count() == 0
