"""Success models: the chance that a campaign succeeds from what is known at launch.

Features, all as staged: main_category, country_code, is_staff_pick (NULL a
level of its own) and launch_month as one-hot levels, the duration band as a
level, and the log of the USD goal and the length in days as numbers with a
missing-value flag.  Pledges, backers, ratios and spotlight are never used:
they are only known after launch.  The model is a Spark ML logistic
regression, trained and applied on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.functions.bands import duration_bucket
from crowdlens.plans.staging import staged_columns

CATEGORICAL = ["category_level", "country_level", "staff_pick_level", "launch_month_level", "duration_level"]
NUMERIC = ["log_goal_usd", "goal_missing", "duration_days", "duration_missing"]
# The effect estimate takes length as a band alone: with the number of days beside it, neither would be its effect.
EFFECT_NUMERIC = ["log_goal_usd", "goal_missing"]
# Factors reported by the effect estimate: categorical features and the numbers they come from.
FACTOR_OF = {
    "category_level": "category",
    "country_level": "country",
    "staff_pick_level": "staff_pick",
    "launch_month_level": "launch_month",
    "duration_level": "duration_band",
    "log_goal_usd": "goal",
}


def level(c) -> F.Column:
    """A text value as a model level; NULL and the empty string are levels of their own."""
    return F.when(c.isNull(), F.lit("(null)")).when(c == "", F.lit("(empty)")).otherwise(c)


def launch_features(staged: DataFrame) -> DataFrame:
    """Model inputs from staged columns; NULLs become a level or a flag, never a dropped row."""
    goal = F.col("goal_usd")
    days = F.col("campaign_duration_days")
    return staged.select(
        "*",
        level(F.col("main_category")).alias("category_level"),
        level(F.col("country_code")).alias("country_level"),
        F.coalesce(F.col("is_staff_pick").cast("string"), F.lit("unknown")).alias("staff_pick_level"),
        F.coalesce(F.col("launch_month").cast("string"), F.lit("unknown")).alias("launch_month_level"),
        F.when(days.isNull(), F.lit("unknown")).otherwise(duration_bucket(days)).alias("duration_level"),
        F.coalesce(F.log1p(F.greatest(goal, F.lit(0.0))), F.lit(0.0)).alias("log_goal_usd"),
        goal.isNull().cast("double").alias("goal_missing"),
        F.coalesce(days.cast("double"), F.lit(0.0)).alias("duration_days"),
        days.isNull().cast("double").alias("duration_missing"),
        F.col("is_successful").cast("double").alias("label"),
    )


def success_pipeline(reg_param: float = 0.01, numeric: Sequence[str] = NUMERIC) -> Pipeline:
    idx = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    ohe = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], dropLast=False,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [*numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[idx, ohe, assembler, lr])


def prepared(rows: DataFrame, id_col: str = "campaign_id") -> DataFrame:
    """Feature rows (with id and, when known, the label), checkpointed to the shared folder.

    Fitting makes several passes (the indexer's, then the optimiser's) and
    the same rows are scored and counted afterwards; the checkpoint cuts the
    lineage so the scan, dedup and staging run once.
    """
    feats = launch_features(rows)
    keep = [id_col, *CATEGORICAL, *NUMERIC] + (["is_successful", "label"] if "is_successful" in rows.columns else [])
    return feats.select(*keep).checkpoint()


def fit_success_model(
    train: DataFrame, model_path: str, reg_param: float = 0.01, numeric: Sequence[str] = NUMERIC
) -> PipelineModel:
    """Fit the pipeline on prepared feature rows, save it to ``model_path`` and return the saved model.

    Scoring uses the model as reloaded: it carries no training summary, which
    would tie the model to the session that trained it.
    """
    fitted = success_pipeline(reg_param, numeric).fit(train)
    fitted.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel, rows: DataFrame, id_col: str) -> DataFrame:
    """``id_col``, the staged outcome when present, and ``p_success`` for every prepared row."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1].alias("p_success")
    keep = [id_col] + (["is_successful"] if "is_successful" in rows.columns else [])
    return scored.select(*keep, p)


def is_held_out(id_col: str = "campaign_id", folds: int = 5):
    return F.pmod(F.col(id_col), F.lit(folds)) == 0


def success_model_fit(staged: DataFrame, model_path: str) -> DataFrame:
    """Train on campaigns whose id is not divisible by 5, score those whose id is.

    The fitted pipeline is saved to ``model_path``.
    """
    rows = prepared(staged)
    model = fit_success_model(rows.filter(~is_held_out()), model_path)
    test = rows.filter(is_held_out())
    return score(model, test, "campaign_id").select("campaign_id", "is_successful", "p_success")


def auc(scored: DataFrame, label: str = "is_successful") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_success", labelCol="_label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("_label", F.col(label).cast("double")))


def live_features(lake: DataFrame) -> DataFrame:
    """Staged-style columns of live campaigns (state 2, id present) from lake or raw rows."""
    live = lake.filter(F.col("id").isNotNull() & (F.col("state") == 2))
    return live.select(*staged_columns())


def live_campaign_scoring(staged: DataFrame, lake: DataFrame, model_path: str) -> DataFrame:
    """Chance of success of campaigns still live at ingest, from a model of all finished ones."""
    model = fit_success_model(prepared(staged), model_path)
    scored = score(model, prepared(live_features(lake)), "campaign_id")
    return scored.select(F.col("campaign_id").alias("id"), "p_success")


EFFECT_SCHEMA = T.StructType(
    [
        T.StructField("factor", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
    ]
)


def feature_index(scored: DataFrame) -> dict[tuple[str, str | None], int]:
    """Position of each (feature column, level) in the assembled vector, from its ML metadata.

    One-hot slots are named ``<column>_vec_<level>``; numeric slots carry the
    column name and map to (column, None).
    """
    attrs = scored.schema["features"].metadata["ml_attr"]["attrs"]
    out: dict[tuple[str, str | None], int] = {}
    for group in attrs.values():
        for a in group:
            name = a["name"]
            for c in CATEGORICAL:
                if name.startswith(f"{c}_vec_"):
                    out[(c, name[len(c) + 5:])] = a["idx"]
                    break
            else:
                out[(name, None)] = a["idx"]
    return out


def success_factor_effects(spark: SparkSession, staged: DataFrame, model_path: str) -> DataFrame:
    """Each factor level's effect on the log-odds of success, holding the other factors fixed.

    One logistic regression over all factors; a categorical level's
    coefficient is reported against its factor's most common level, and the
    goal's per log-dollar.  Level counts and
    raw success rates come from one grouped aggregate over (factor, level)
    pairs of the staged rows, combined map-side before the shuffle.
    """
    feats = prepared(staged)
    model = fit_success_model(feats, model_path, numeric=EFFECT_NUMERIC)
    coefs = model.stages[-1].coefficients.toArray()
    index = feature_index(model.transform(feats))
    entries = []
    for i, c in enumerate(CATEGORICAL):
        labels = list(model.stages[0].labelsArray[i])
        base = coefs[index[(c, labels[0])]]
        for level in labels:
            coef = float(coefs[index[(c, level)]] - base)
            entries.append((FACTOR_OF[c], level, coef, math.exp(coef)))
    for n in EFFECT_NUMERIC:
        if n in FACTOR_OF:
            coef = float(coefs[index[(n, None)]])
            entries.append((FACTOR_OF[n], "per_unit", coef, math.exp(coef)))
    effects = spark.createDataFrame(entries, EFFECT_SCHEMA)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(FACTOR_OF[c]).alias("factor"), F.col(c).alias("level")) for c in CATEGORICAL])
    )
    counts = (
        feats.select(pairs.alias("p"), "label")
        .groupBy(F.col("p.factor").alias("factor"), F.col("p.level").alias("level"))
        .agg(F.count(F.lit(1)).alias("campaigns"), F.avg("label").alias("success_share"))
    )
    out = effects.join(counts, ["factor", "level"], "left")
    return out.select(
        "factor", "level", "coefficient", "odds_ratio",
        F.col("campaigns").cast("bigint").alias("campaigns"),
        F.round(F.col("success_share") * 100, 2).alias("success_rate_pct"),
    )
