"""Entry points of every job, each taking a Spark session and a data folder.

A data folder holds the source tables as Parquet: ``campaign_shard_0.parquet``,
``campaign_shard_1.parquet`` (read in that order) and ``campaign_updates.parquet``.
Jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir``, in ``crowdlens/<data folder name>/``; pass explicit
paths to the functions in ``crowdlens.plans`` to write elsewhere.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators.dedup import keep_first
from crowdlens.plans import analysis as A
from crowdlens.plans import audits as U
from crowdlens.plans import checks as C
from crowdlens.plans import factors as FA
from crowdlens.plans import figures as FG
from crowdlens.plans import history as H
from crowdlens.plans import marts as M
from crowdlens.plans import model as ML
from crowdlens.plans import peers as P
from crowdlens.plans import refresh as R
from crowdlens.plans import tiles as TL
from crowdlens.plans import updates as UP
from crowdlens.plans.ingest import ingest_shards as _ingest
from crowdlens.plans.staging import stage_campaigns
from crowdlens.schema import SOURCE_COLUMN_NAMES
from crowdlens.sources.names import Names
from crowdlens.sources.shards import ORDER_COLUMNS, SOURCE_FILE, shard_union
from crowdlens.sources.tables import publish_table, publish_view, read_raw_table, shared_root
from crowdlens.streaming import final_states as SF
from crowdlens.streaming import shard_ingest as SI
from crowdlens.streaming import update_upsert as SU
from crowdlens.sources.fs import completed_at

SHARD_FILES = ("campaign_shard_0.parquet", "campaign_shard_1.parquet")
UPDATES_FILE = "campaign_updates.parquet"


def shard_paths(data_dir: str) -> list[str]:
    return [f"{data_dir.rstrip('/')}/{name}" for name in SHARD_FILES]


def updates_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{UPDATES_FILE}"


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs over ``data_dir`` keep their tables, under the shared folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{shared_root(spark)}/crowdlens/{base}-{tag}"


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged campaigns of the raw table."""
    return stage_campaigns(raw_rows(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return M.publish_mart(spark, staged(spark, data_dir), name, output_root(spark, data_dir))


def mart_success_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_success_by_category")


def mart_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_campaign_summary")


def mart_duration_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_duration_analysis")


def mart_goal_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_goal_size_analysis")


def mart_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_monthly_trends")


def mart_staff_pick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "mart_staff_pick_impact")


# Ingestion layer ---------------------------------------------------------------------------


def layout(spark: SparkSession, data_dir: str) -> R.Layout:
    return R.Layout(output_root(spark, data_dir))


def tagged_shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard row with its shard ordinal, file and row position."""
    return shard_union(spark, shard_paths(data_dir), leading=SOURCE_COLUMN_NAMES)


def shard_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of all present shards over the union of their columns, tagged with origin."""
    return tagged_shard_rows(spark, data_dir).drop(SOURCE_FILE)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per id by shard and row position; NULL ids are one id."""
    return keep_first(tagged_shard_rows(spark, data_dir), ["id"], ORDER_COLUMNS).drop(SOURCE_FILE)


def ingest_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake folder from the shards and return it."""
    return _ingest(spark, shard_paths(data_dir), layout(spark, data_dir).lake).lake


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then replace the month-partitioned raw table; return the table."""
    return R.load_shards(spark, shard_paths(data_dir), layout(spark, data_dir))


def refresh_ingestion_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.refresh_ingestion_layer(spark, shard_paths(data_dir), layout(spark, data_dir))


def shard_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.shard_schema_drift(spark, shard_paths(data_dir))


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.duplicate_id_audit(tagged_shard_rows(spark, data_dir))


def keep_first_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.keep_first_losses(tagged_shard_rows(spark, data_dir))


# Default range of the launch-date read: one calendar year, starting mid-month.
LAUNCH_RANGE = ("2021-03-15", "2022-03-14")


def launch_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table's campaigns launched in ``LAUNCH_RANGE``."""
    raw = raw_rows(spark, data_dir)
    return U.launch_range_read(raw, *LAUNCH_RANGE)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table, loaded first if it is missing, unfinished or made from other shard files than there are now."""
    lay = layout(spark, data_dir)
    if not R.is_current(spark, shard_paths(data_dir), lay):
        return load_raw_table(spark, data_dir)
    return read_raw_table(spark, lay.raw)


def staging_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.staging_exclusion_report(raw_rows(spark, data_dir))


def raw_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.raw_partition_profile(raw_rows(spark, data_dir))


# Staging, checks and refreshes -------------------------------------------------------------


def staging_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(staged(spark, data_dir), R.STAGING_VIEW)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.staging_checks(staged(spark, data_dir))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.mart_checks(M.build_marts_one_pass(staged(spark, data_dir)))


def quarantine_invalid_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    return C.quarantine_invalid_campaigns(
        spark, staged(spark, data_dir), f"{root}/staged_clean", f"{root}/staged_quarantine"
    )


def validated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validated_refresh(spark, shard_paths(data_dir), layout(spark, data_dir), mode="block")


def validated_refresh_report_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validated_refresh(spark, shard_paths(data_dir), layout(spark, data_dir), mode="report")


def published_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.published_refresh(spark, shard_paths(data_dir), layout(spark, data_dir))


def refresh_mart_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts from the raw table as it stands; load it first only when there is none."""
    lay = layout(spark, data_dir)
    raw = read_raw_table(spark, lay.raw) if completed_at(spark, lay.raw) else load_raw_table(spark, data_dir)
    return R.refresh_mart_layer(spark, raw, lay)


# Analyses -----------------------------------------------------------------------------------


def success_measures_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.success_measures_by_keys(staged(spark, data_dir))


def category_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_country_rollup(staged(spark, data_dir))


def category_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_yearly_trends(staged(spark, data_dir))


def staff_pick_lift_by_goal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.staff_pick_lift_by_goal_band(staged(spark, data_dir))


def duration_goal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_goal_grid(staged(spark, data_dir))


def duration_band_mean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_band_mean_days(staged(spark, data_dir))


def top_category_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_category_per_country(staged(spark, data_dir))


def goal_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.goal_quantiles_by_band(staged(spark, data_dir))


def goal_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.goal_quantiles_by_category(staged(spark, data_dir))


def fx_direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fx_direction_audit(staged(spark, data_dir))


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_name_conflicts(staged(spark, data_dir))


def outcome_amount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.outcome_amount_conflicts(staged(spark, data_dir))


def currency_country_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.currency_country_mismatches(staged(spark, data_dir))


def success_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.success_factor_ranking(staged(spark, data_dir))


def success_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.success_by_progress(raw_rows(spark, data_dir), updates(spark, data_dir))


def category_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.category_spelling_report(raw_rows(spark, data_dir))


def goal_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of flagged campaigns, and return how far they move each mean."""
    rows = staged(spark, data_dir)
    publish_table(spark, FG.goal_outliers(rows), "goal_outliers", f"{output_root(spark, data_dir)}/goal_outliers")
    return FG.goal_outlier_audit(rows)


def launch_lead_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.launch_lead_time_by_category(staged(spark, data_dir))


# Dashboard tiles ----------------------------------------------------------------------------


def tile_category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_category_leaderboard(staged(spark, data_dir))


def tile_country_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_country_funding(staged(spark, data_dir))


def tile_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_duration_by_day(staged(spark, data_dir))


def tile_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_duration_by_category(staged(spark, data_dir))


def tile_duration_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_duration_by_country(staged(spark, data_dir))


def tile_goal_band_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_goal_band_success(staged(spark, data_dir))


def tile_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_monthly_series(staged(spark, data_dir))


def tile_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.tile_month_of_year(staged(spark, data_dir))


# The re-scrape feed --------------------------------------------------------------------------


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return UP.read_updates(spark, updates_path(data_dir))


def update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, merge the feed into it and write the merged table."""
    raw = load_raw_table(spark, data_dir)
    merged = UP.update_merge(raw, updates(spark, data_dir))
    return UP.write_merged_table(spark, merged, f"{output_root(spark, data_dir)}/updates_merged")


#: When the second delivery of the shards was taken.
REDELIVERED_AT = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def shard_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the first shard with the feed, then both shards as taken later; return the table that is left."""
    lay, feed = R.Layout(f"{output_root(spark, data_dir)}/deliveries"), updates(spark, data_dir)
    R.deliver_shards(spark, shard_paths(data_dir)[:1], UP.SHARD_SNAPSHOT_TIME, feed, lay)
    return R.deliver_shards(spark, shard_paths(data_dir), REDELIVERED_AT, feed, lay)


def competition_at_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.competition_at_launch(raw_rows(spark, data_dir))


def pitch_word_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.pitch_word_success(staged(spark, data_dir))


def live_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.live_peer_benchmark(raw_rows(spark, data_dir), staged(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.apply_feed(H.first_history(raw_rows(spark, data_dir)), updates(spark, data_dir))


#: The days whose marts are rebuilt: the start of each month that the feed covers.
BACKFILL_DAYS = [dt.date(2023, month, 1) for month in range(7, 13)]


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All mart figures as they would have read on each of ``BACKFILL_DAYS``."""
    return FG.mart_backfill(_history(spark, data_dir), BACKFILL_DAYS)


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of all campaigns, from the shards through the feed, under a name; return its versions."""
    history = _history(spark, data_dir)
    names = Names(spark, layout(spark, data_dir).names)
    return names.publish_table("raw", "campaign_history", history).select(*H.HISTORY_COLUMNS)


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_rows(spark, data_dir)
    return FG.refresh_change_report(raw, UP.update_merge(raw, updates(spark, data_dir)), stage_campaigns)


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = raw_rows(spark, data_dir)
    return UP.state_transitions(lake, updates(spark, data_dir))


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return UP.late_update_audit(updates(spark, data_dir))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_rows(spark, data_dir)
    return R.incremental_refresh(spark, updates(spark, data_dir), layout(spark, data_dir), mode="block")


def incremental_refresh_report_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_rows(spark, data_dir)
    return R.incremental_refresh(spark, updates(spark, data_dir), layout(spark, data_dir), mode="report")



# Streams --------------------------------------------------------------------------------------

SHARD_GLOB = "campaign_shard_*.parquet"
UPDATES_GLOB = "campaign_updates.parquet"


def streaming_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shard files of ``data_dir`` into the streamed lake table until all are in."""
    root = output_root(spark, data_dir)
    out = f"{root}/stream_lake"
    SI.start_shard_ingest(spark, data_dir, out, f"{out}/_checkpoint", glob=SHARD_GLOB, first=SHARD_FILES).awaitTermination()
    return SI.ingested_table(spark, out)


def streaming_update_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, then stream the feed into it until the feed is in."""
    lay = layout(spark, data_dir)
    load_raw_table(spark, data_dir)
    log = f"{lay.root}/stream_upsert_changelog"
    SU.start_update_upsert(spark, data_dir, log, f"{log}/_checkpoint", glob=UPDATES_GLOB).awaitTermination()
    return SU.compact(spark, lay.raw, log, f"{lay.root}/stream_upserted")


def streaming_daily_final_states(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    changelog = f"{root}/stream_final_states_changelog"
    SF.start_daily_final_states(spark, data_dir, changelog, f"{changelog}/_checkpoint", glob=UPDATES_GLOB).awaitTermination()
    return SF.daily_final_states(spark, changelog)


# Success models -------------------------------------------------------------------------------


def success_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    return ML.success_model_fit(staged(spark, data_dir), f"{root}/models/success")


def live_campaign_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    return ML.live_campaign_scoring(staged(spark, data_dir), raw_rows(spark, data_dir), f"{root}/models/live")


def success_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, data_dir)
    return ML.success_factor_effects(spark, staged(spark, data_dir), f"{root}/models/effects")
