"""Classifier that suggests a call number class for each title."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID
from lendflow.functions.text import words
from lendflow.plans.models.training import fit_and_publish, held_out
from lendflow.scratch import materialize
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

N_WORD_BUCKETS = 1 << 18
N_FEATURE_BUCKETS = 1 << 15


def _hash_bib_words(tables: Tables) -> DataFrame:
    """Hash each bib's words into a set of buckets (``slots``), bounded regardless of text length."""
    field_texts = (fields.TITLE | fields.SUMMARY | fields.SUBJECT).values(
        tables, "text"
    )
    texts = field_texts.union(records.get_best_titles(tables))
    return (
        texts.select(BIB_ID, F.explode(F.array_distinct(words("text"))).alias("word"))
        .groupBy(BIB_ID)
        .agg(F.collect_set(F.pmod(F.hash("word"), N_WORD_BUCKETS)).alias("slots"))
    )


def call_class_model(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Predict each title's main numeric class (0 to 9), for use when a record lacks a call number.

    Trains a Naive Bayes classifier on the words in titles, summaries and subjects. A bib's label
    is the first digit of its lowest call number that starts with three digits. 20% of the labeled
    bibs are held out.
    """
    tables = Tables.of(spark, source)
    labels = (
        fields.CALL_NUMBER.values(tables, "call")
        .filter(F.col("call").rlike("^[0-9]{3}"))
        .groupBy(BIB_ID)
        .agg(F.min(F.substring("call", 1, 1).cast("int")).alias("actual_class"))
    )
    examples = materialize(
        records.get_bibs(tables)
        .join(labels, BIB_ID, "left")
        .join(_hash_bib_words(tables), BIB_ID, "left")
        .select(
            BIB_ID,
            (F.isnotnull("actual_class") & held_out(BIB_ID)).alias("held_out"),
            "actual_class",
            F.coalesce("slots", F.array()).alias("slots"),
        )
    )
    train_df = examples.filter("actual_class IS NOT NULL AND NOT held_out")
    # Naive Bayes predicts an index into the classes seen in training, which may not be all ten.
    (classes,) = train_df.agg(F.sort_array(F.collect_set("actual_class"))).first()
    stages = [
        HashingTF(
            inputCol="slots",
            outputCol="features",
            numFeatures=N_FEATURE_BUCKETS,
            binary=True,
        ),
        NaiveBayes(labelCol="actual_class", smoothing=0.3),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(map(str, classes))
        ),
    ]
    model = fit_and_publish(stages, train_df, OutputFolder(spark, out), "call_class")
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("predicted", F.lit(None))
    )
    return scored.selectExpr(
        BIB_ID, "held_out", "actual_class", "int(predicted) AS predicted_class"
    )
