"""Incrementally maintain the newest titles per category as titles are catalogued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendflow.catalog import records
from lendflow.catalog.categories import (
    TitleClassifier,
    load_rules,
    publication_year_feature,
)
from lendflow.catalog.records import BIB_ID
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import top_k
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables
from lendflow.streaming.job import StreamJob
from lendflow.streaming.logs import BatchLog
from lendflow.streaming.replay import replay


class NewestTitles(StreamJob):
    """Classifies each batch of bib records and merges it into the previous batch's top-k lists."""

    name = "newest_titles"
    streamed = ("bib_record",)

    @property
    def _lists(self) -> BatchLog:
        return self._state(
            "lists",
            f"category string, position int, {BIB_ID} bigint, title string, "
            "cataloging_date_gmt timestamp",
        )

    def start(self, tables: Tables) -> list[StreamingQuery]:
        year_feature = publication_year_feature(self.settings.publication_years)
        classifier = TitleClassifier(load_rules(tables), year_feature)

        def build_recent_features(static_tables: Tables) -> DataFrame:
            features_df = classifier.evidence(static_tables).filter(
                classifier.has(year_feature)
            )
            return features_df.join(
                records.get_best_titles(static_tables), BIB_ID, "left"
            )

        (features_df,) = self._lookups(tables, build_recent_features)
        eligible_df = classifier.profiles(tables, features_df).filter(
            "cataloging_date_gmt IS NOT NULL"
        )
        columns = ["category", BIB_ID, "title", "cataloging_date_gmt"]
        newest_first = [F.desc("cataloging_date_gmt"), F.desc(BIB_ID)]

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            candidates_df = union_by_name(
                [batch_df, self._lists.read_previous(batch_id).select(*columns)]
            )
            newest_df = top_k(
                candidates_df, ["category"], newest_first, self.settings.list_length
            )
            self._lists.write(newest_df, batch_id)

        return [
            self._for_each_batch(
                classifier.categorize(eligible_df).select(*columns), merge_batch
            )
        ]

    def result(self) -> DataFrame:
        return self._lists.read_last().drop("batch_id")


def stream_newest_titles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Classify titles as they are catalogued and maintain the 20 newest per category."""
    return replay(NewestTitles, spark, source, settings, out)
