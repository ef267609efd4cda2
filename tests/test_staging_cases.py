"""Hand-worked staging and mart cases on small rows built here (made up for the tests)."""

import datetime as dt

import pytest

from crowdlens.plans import marts as M
from crowdlens.plans.staging import stage_campaigns
from crowdlens.sources.tables import RAW_SCHEMA

BASE = dict(
    id=1, name="n", blurb="b", category="Art/Painting", country="us", country_displayable_name="US",
    state=1, goal=1000.0, pledged=1500.0, usd_pledged=1500.0, converted_pledged_amount=1500, currency="USD",
    backers_count=30, launched_at=1609459200, deadline=1612051200, created_at=1609372800,
    staff_pick=True, spotlight=False, fx_rate=1.0, static_usd_rate=1.0, ratio=1.5, language="en",
    slug="s", launched_date=dt.date(2021, 1, 1),
)


def raw(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, id=i + 1)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def stage1(spark, **change):
    rows = stage_campaigns(raw(spark, change)).collect()
    return rows[0] if rows else None


def test_base_row(spark):
    r = stage1(spark)
    assert (r.main_category, r.sub_category, r.country_code) == ("art", "painting", "US")
    assert r.funding_ratio == 1.5 and r.avg_pledge_usd_per_backer == 50.0
    assert r.campaign_duration_days == 30 and r.is_overfunded and r.is_successful
    assert r.launch_year == 2021 and r.launch_month == 1


@pytest.mark.parametrize(
    "category,main,sub",
    [(" Games ", "games", None), ("Art / Ink/Pen", "art ", " ink"), ("art/", "art", ""), (None, None, None),
     ("\tfood ", "food", None)],
)
def test_category_split(spark, category, main, sub):
    r = stage1(spark, category=category)
    assert (r.main_category, r.sub_category) == (main, sub)


@pytest.mark.parametrize("change", [dict(state=2), dict(state=None), dict(id=None)])
def test_unfinished_or_unidentified_rows_dropped(spark, change):
    assert stage1(spark, **change) is None


def test_money_edges(spark):
    assert stage1(spark, goal=0.0).funding_ratio is None
    assert stage1(spark, goal=0.0).goal_usd == 0.0
    assert not stage1(spark, goal=0.0).is_overfunded
    assert stage1(spark, pledged=1000.0).is_overfunded
    r = stage1(spark, pledged=None)
    assert r.funding_ratio is None and not r.is_overfunded
    assert stage1(spark, fx_rate=1.25).goal_usd == 800.0
    for rate in (0.0, -1.0, None):
        assert stage1(spark, fx_rate=rate).goal_usd is None
    r = stage1(spark, fx_rate=0.0000004)
    assert r.fx_rate == 0.0 and r.goal_usd == 2500000000.0
    assert stage1(spark, backers_count=0).avg_pledge_usd_per_backer is None


def test_rounding_is_half_away_from_zero_on_the_binary_value(spark):
    assert stage1(spark, goal=1.005).goal_local == 1.0
    assert stage1(spark, goal=2.5, fx_rate=1.0).goal_usd == 2.5
    assert stage1(spark, usd_pledged=-0.001).pledged_usd == 0.0


def test_durations_count_midnights(spark):
    assert stage1(spark, launched_at=1609545599, deadline=1609545600).campaign_duration_days == 1
    assert stage1(spark, launched_at=1609459200, deadline=1609545599).campaign_duration_days == 0
    r = stage1(spark, launched_at=None)
    assert r.launched_date is None and r.campaign_duration_days is None


def test_duration_bands(spark):
    days = [7, 8, 14, 15, 21, 22, 30, 31, 45, 46, 60, 61, 120, 121]
    df = raw(spark, *[dict(deadline=1609459200 + d * 86400) for d in days])
    out = {r.duration_bucket: r.total_campaigns for r in M.mart_duration_analysis(stage_campaigns(df)).collect()}
    assert out == {"1_1_to_7_days": 1, "2_8_to_14_days": 2, "3_15_to_21_days": 2, "4_22_to_30_days": 2,
                   "5_31_to_45_days": 2, "6_46_to_60_days": 2, "7_over_60_days": 2}


def test_goal_bands(spark):
    goals = [999.99, 999.996, 1000, 5000, 10000, 25000, 50000, 100000]
    df = raw(spark, *[dict(goal=float(g)) for g in goals])
    out = {r.goal_bucket: r.total_campaigns for r in M.mart_goal_size_analysis(stage_campaigns(df)).collect()}
    assert out == {"1_under_1k": 1, "2_1k_to_5k": 2, "3_5k_to_10k": 1, "4_10k_to_25k": 1,
                   "5_25k_to_50k": 1, "6_50k_to_100k": 1, "7_over_100k": 1}


def test_country_threshold_and_names(spark):
    rows = [dict(country="ZY")] * 9 + [dict(country="ZZ")] * 10
    rows += [dict(country="GB", country_displayable_name="UK")] * 10
    rows += [dict(country="GB", country_displayable_name="United Kingdom")] * 10
    rows += [dict(country=None)] * 10
    out = M.mart_campaign_summary(stage_campaigns(raw(spark, *rows))).collect()
    keys = sorted((r.country_code or "", r.country_name) for r in out)
    assert keys == [("", "US"), ("GB", "UK"), ("GB", "United Kingdom"), ("ZZ", "US")]
    assert [r.top_category for r in out if r.country_code is None] == [None]


def test_top_category_tie_goes_to_smallest(spark):
    rows = [dict(category="art/x")] * 5 + [dict(category="games/y")] * 5
    out = M.mart_campaign_summary(stage_campaigns(raw(spark, *rows))).collect()
    assert out[0].top_category == "art"


def test_staff_pick_cohorts_and_lift(spark):
    rows = [dict(staff_pick=True, state=1)] * 2 + [dict(staff_pick=True, state=0)]
    rows += [dict(staff_pick=False, state=1)] + [dict(staff_pick=False, state=0)] * 2
    rows += [dict(staff_pick=None, state=1)]
    staged = stage_campaigns(raw(spark, *rows))
    imp = M.mart_staff_pick_impact(staged).collect()[0]
    assert (imp.staff_pick_success_rate_pct, imp.non_pick_success_rate_pct, imp.success_rate_lift_pct) == (
        66.67, 33.33, 33.34)
    cat = M.mart_success_by_category(staged).collect()[0]
    assert cat.total_campaigns == 7 and cat.staff_pick_rate_pct == 42.86


def test_category_without_picks_has_null_cohort(spark):
    staged = stage_campaigns(raw(spark, dict(staff_pick=False), dict(staff_pick=False, state=0)))
    imp = M.mart_staff_pick_impact(staged).collect()[0]
    assert imp.staff_pick_campaigns is None and imp.staff_pick_success_rate_pct is None
    assert imp.success_rate_lift_pct is None and imp.backer_lift is None


def test_empty_input_gives_empty_marts_with_schemas(spark):
    staged = stage_campaigns(raw(spark, dict(state=2)))
    for name, build in M.MART_BUILDERS.items():
        out = build(staged)
        assert out.count() == 0, name
        assert len(out.columns) > 5


def test_means_round_ties_away_from_zero(spark):
    staged = stage_campaigns(raw(spark, dict(usd_pledged=0.01), dict(usd_pledged=0.0)))
    out = M.mart_success_by_category(staged).collect()[0]
    assert out.avg_pledged_usd == 0.01 and out.total_pledged_usd == 0.01
    staged = stage_campaigns(raw(spark, dict(usd_pledged=-0.01), dict(usd_pledged=0.0)))
    assert M.mart_success_by_category(staged).collect()[0].avg_pledged_usd == -0.01


def test_session_time_zone_does_not_move_dates(spark):
    r = stage1(spark, launched_at=1609459200)
    assert r.launched_date == dt.date(2021, 1, 1)


def test_one_pass_marts_equal_single_marts(spark):
    from tests import compare as C

    rows = [dict(deadline=1609459200 + d * 86400, goal=float(g), staff_pick=p, country=c, launched_at=la)
            for d, g, p, c, la in [(7, 500, True, "us", 1609459200), (0, 1000, False, "gb", 1609459200),
                                   (130, 99999.99, None, None, 1609459200), (30, 25000, True, "us", None),
                                   (45, 0, False, "de", 1612137600)]]
    staged = stage_campaigns(raw(spark, *rows))
    one = M.build_marts_one_pass(staged, checkpoint=False)
    for name, build in M.MART_BUILDERS.items():
        single = build(staged)
        assert one[name].columns == single.columns, name
        assert C.spark_rows(one[name], single.columns) == C.spark_rows(single, single.columns), name


def test_one_pass_on_empty_input_keeps_schemas(spark):
    staged = stage_campaigns(raw(spark, dict(state=2)))
    one = M.build_marts_one_pass(staged, checkpoint=False)
    for name, build in M.MART_BUILDERS.items():
        types = [(f.name, f.dataType) for f in build(staged).schema.fields]
        assert one[name].count() == 0 and [(f.name, f.dataType) for f in one[name].schema.fields] == types, name
