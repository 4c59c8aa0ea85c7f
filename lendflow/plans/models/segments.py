"""Patron segmentation: cluster patrons by the material formats they borrow."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import records
from lendflow.catalog.records import BIB_ID, ITEM_ID, PATRON_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.plans.models.training import k_means
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

# Format codes: fiction, non-fiction, biography, large type, comics, picture book, spoken word,
# music, video and game.
FORMATS = ("a", "n", "b", "l", "o", "p", "i", "j", "g", "m")
N_SHARES = len(FORMATS) + 1
N_SEGMENTS = 6
MIN_LOANS = 3


def format_shares(tables: Tables, settings: Settings) -> DataFrame:
    """Compute loan ``shares`` by format for individual patrons with at least ``MIN_LOANS`` loans.

    The last element covers null and unlisted formats.
    """
    loans = tables["checkout"].join(records.get_primary_bibs(tables), ITEM_ID, "left")
    format_col = F.col("bcode2")
    conditions = [format_col == code for code in FORMATS] + [
        format_col.isNull() | ~format_col.isin(*FORMATS)
    ]
    n_loans = F.count("*")
    shares = F.array(*(F.count_if(condition) / n_loans for condition in conditions))
    return (
        skew_safe_join(loans, records.get_bibs(tables), BIB_ID, "left")
        .groupBy(PATRON_ID)
        .agg(n_loans.alias("n_loans"), shares.alias("shares"))
        .filter(F.col("n_loans") >= MIN_LOANS)
        .join(records.get_individual_patrons(tables, settings), PATRON_ID, "left_semi")
    )


def patron_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Cluster patrons into six segments by the formats they borrow, to match feeds to audiences.

    Uses k-means, and writes each segment's size and mean format shares to a table.
    """
    patrons = materialize(format_shares(Tables.of(spark, source), settings))
    if patrons.isEmpty():
        segmented = patrons.withColumn("segment", F.lit(0))
    else:
        features_df = patrons.withColumn("features", array_to_vector("shares"))
        segmented = (
            k_means(N_SEGMENTS, "segment")
            .fit(features_df)
            .transform(features_df)
            .drop("features")
        )
    mean_shares = F.array(*(F.avg(F.col("shares")[index]) for index in range(N_SHARES)))
    profiles = segmented.groupBy("segment").agg(
        F.count("*").alias("n_patrons"), mean_shares.alias("mean_shares")
    )
    OutputFolder(spark, out).write_table("patron_segments", profiles)
    return segmented
