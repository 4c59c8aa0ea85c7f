"""Regression model for the expected number of holds per title."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import holds, records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.functions.dates import days_since
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.models.training import SCORE_DECIMALS, fit_and_publish, held_out
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

PREDICTORS = {
    "log_copies": "log1p(n_copies)",
    "log_loans": "log1p(n_loans)",
    "log_locations": "log1p(n_locations)",
    "share_out": "n_loans / greatest(n_copies, 1)",
    "copies_band": "string(floor(log2(1 + n_copies)))",
    "loans_band": "string(floor(log2(1 + n_loans)))",
    "age_band": "string(floor(log2(1 + abs(age_days))))",
    "format": "bcode2",
    "language": "language_code",
}
# Small enough for the normal equation solver, which fits exactly in a single pass over the data.
N_FEATURE_BUCKETS = 512
# Caps the log-scale prediction so that it stays finite for titles unlike the training data.
MAX_LOG_HOLDS = 40.0


def _title_demand(tables: Tables) -> DataFrame:
    """Return every bib with its copy, location, loan and local hold counts."""
    hold_counts = holds.count_holds(holds.get_local_holds(tables), "record_id", "n")
    items = records.get_items_with_loan_status(tables).join(
        hold_counts.toDF(ITEM_ID, "holds"), ITEM_ID, "left"
    )
    copy_stats = (
        skew_safe_join(records.primary_links(tables), items, ITEM_ID)
        .groupBy(BIB_ID)
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("location_code").alias("n_locations"),
            F.count_if("on_loan").alias("n_loans"),
            F.sum(F.when(F.col(ITEM_ID) != F.col(BIB_ID), F.col("holds"))).alias(
                "on_copies"
            ),
        )
    )
    return (
        records.get_bibs(tables)
        .join(copy_stats, BIB_ID, "left")
        .join(hold_counts.toDF(BIB_ID, "on_title"), BIB_ID, "left")
        .fillna(0)
        .withColumn("n_holds", F.expr("on_copies + on_title"))
    )


def hold_demand_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Predict each title's hold count from its copies, loans and metadata, to spot unusual demand.

    Fits a ridge regression to the log-transformed count, so that a single bestseller does not
    dominate the fit. 20% of the bibs are held out.
    """
    examples = materialize(
        _title_demand(Tables.of(spark, source))
        .withColumn("age_days", days_since("cataloging_date_gmt", settings.as_of))
        .select(
            BIB_ID,
            held_out(BIB_ID).alias("held_out"),
            "n_holds",
            *(F.expr(sql_expr).alias(name) for name, sql_expr in PREDICTORS.items()),
        )
    )
    stages = [
        FeatureHasher(
            inputCols=list(PREDICTORS),
            outputCol="features",
            numFeatures=N_FEATURE_BUCKETS,
        ),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    train_df = examples.filter("NOT held_out").withColumn("label", F.log1p("n_holds"))
    model = fit_and_publish(stages, train_df, OutputFolder(spark, out), "hold_demand")
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    clipped_log_holds = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_HOLDS)
    )
    predicted_holds = F.round(F.expm1(clipped_log_holds), SCORE_DECIMALS)
    return scored.select(
        BIB_ID, "held_out", "n_holds", predicted_holds.alias("predicted_holds")
    )
