"""Classifier that scores each loan's risk of becoming overdue."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import ITEM_ID, PATRON_ID
from lendflow.functions.dates import start_of_day
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.models.training import SCORE_DECIMALS, fit_and_publish, held_out
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

CATEGORICAL_COLUMNS = ["ptype_code", "loanrule_code_num", "location_code", "desk"]
N_FEATURE_BUCKETS = 1 << 12


def overdue_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Predict each loan's probability of becoming overdue, so that reminders can be targeted.

    Trains a logistic regression on patron type, fines, location, desk and loan rule. Dates and
    renewals are excluded because they would leak the label. The holdout split is by patron: 20%
    of the patrons are held out with all their loans.
    """
    tables = Tables.of(spark, source)
    loans = tables["checkout"].filter("due_gmt IS NOT NULL")
    loans = loans.join(records.items(tables), ITEM_ID, "left")
    amount_owed = F.greatest(F.col("owed_amt").cast("double"), F.lit(0.0))
    examples = materialize(
        skew_safe_join(loans, records.get_patrons(tables), PATRON_ID).select(
            ITEM_ID,
            PATRON_ID,
            held_out(PATRON_ID).alias("held_out"),
            (F.col("due_gmt") < F.lit(start_of_day(settings.as_of)))
            .cast("double")
            .alias("label"),
            (amount_owed > 0).alias("owes"),
            F.log1p(amount_owed).alias("log_owed"),
            *CATEGORICAL_COLUMNS,
        )
    )
    stages = [
        FeatureHasher(
            inputCols=[*CATEGORICAL_COLUMNS, "owes", "log_owed"],
            categoricalCols=CATEGORICAL_COLUMNS,
            numFeatures=N_FEATURE_BUCKETS,
            outputCol="features",
        ),
        LogisticRegression(family="binomial", regParam=0.02, maxIter=30, tol=1e-4),
    ]
    train_df = examples.filter("NOT held_out")
    model = fit_and_publish(stages, train_df, OutputFolder(spark, out), "overdue_risk")
    if model is None:
        scored = examples.withColumn("risk", F.lit(0.5))
    else:
        risk = F.round(1 - vector_to_array("probability")[0], SCORE_DECIMALS)
        scored = model.transform(examples).withColumn("risk", risk)
    return scored.selectExpr(
        ITEM_ID, PATRON_ID, "held_out", "label = 1 AS is_overdue", "risk"
    )
