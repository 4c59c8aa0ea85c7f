"""Deduplicate and cache the provider fetch log, and parse and validate its XML responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.markup import provider_summary, xml_error
from lendflow.operators.ranking import first_per_key
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.schemas import SCHEMAS
from lendflow.sources.tables import Source, Tables

REQUEST_KEY = ["resource", "id_kind", "identifier"]
# The cache has the same schema as the fetch log, so its directory can replace the log as an input.
CACHE_TABLE = "provider_cache/provider_response"


def get_latest_responses(log_df: DataFrame) -> DataFrame:
    """Return the latest fetch per request key, even if it failed. The highest id breaks ties."""
    return first_per_key(log_df, REQUEST_KEY, [F.desc("fetched_gmt"), F.desc("id")])


def latest_response_value(resource: str, column: str) -> Column:
    """Aggregate an identifier's fetches to ``column`` of its latest response for ``resource``."""
    fetch = F.when(F.col("resource") == resource, F.struct("fetched_gmt", "id", column))
    return F.max(fetch)[column]


def upsert_response_cache(outputs: OutputFolder, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch of the fetch log into the cache of latest responses and return the cache.

    The upsert is idempotent and batches may arrive in any order. Readers see the previous version
    of the cache until the write commits.
    """
    existing_df = outputs.read_table(CACHE_TABLE, SCHEMAS["provider_response"])
    cache_df = outputs.write_table(
        CACHE_TABLE, get_latest_responses(existing_df.unionByName(batch_df))
    )
    return cache_df.selectExpr(
        *REQUEST_KEY, "id AS fetch_id", "fetched_gmt", "n_bytes", "body"
    )


def refresh_provider_cache(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert the fetch log into the cache of the latest response per request key."""
    return upsert_response_cache(
        OutputFolder(spark, out), Tables.of(spark, source)["provider_response"]
    )


def extract_provider_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the summary from each latest XML response; malformed or missing XML gives ``''``."""
    log_df = Tables.of(spark, source)["provider_response"].filter(
        "resource = 'summary'"
    )
    return get_latest_responses(log_df).select(
        "id_kind", "identifier", provider_summary("body").alias("summary")
    )


def xml_document_validation(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Validate each fetched XML document and store it as well-formed or quarantined with its error.

    Documents are stored unchanged as UTF-8 text in a single table partitioned by ``verdict``.
    """
    log_df = Tables.of(spark, source)["provider_response"]
    validated_df = (
        log_df.filter("resource = 'summary' AND body IS NOT NULL")
        .select("id", "body")
        .distinct()
        .withColumn("reason", xml_error("body"))
        .withColumn(
            "verdict",
            F.when(F.isnull("reason"), "well_formed").otherwise("quarantined"),
        )
    )
    stored_df = OutputFolder(spark, out).write_table(
        "provider_documents", validated_df, by="verdict"
    )
    return stored_df.select("id", F.isnull("reason").alias("ok"), "reason")
