"""Confirmations of newly placed holds. Messages are queued in an outbox table, never sent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog import fields, holds
from lendflow.catalog.contacts import raw_emails
from lendflow.catalog.records import PATRON_ID
from lendflow.functions.dates import SECONDS_PER_HOUR, period_index
from lendflow.functions.links import catalog_link
from lendflow.functions.text import render, without_edge_punctuation
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import collect_ordered
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

CONFIRMATION_COLUMNS = ("bib_num", "placed_gmt", "email", "title")
CONFIRMATION_SCHEMA = "bib_num bigint, placed_gmt timestamp, email string, title string"


def confirmations_since(tables: Tables, since: datetime | None) -> DataFrame:
    """Return deduplicated confirmations for local holds placed after ``since`` (no cutoff if None).

    ``recorded_gmt`` is the earliest arrival time among the holds for each confirmation.
    """
    placed_at = F.col("placed_gmt")
    is_new = placed_at.isNotNull() if since is None else placed_at > F.lit(since)
    holds_with_email = skew_safe_join(
        holds.get_local_holds(tables).filter(is_new), raw_emails(tables), PATRON_ID
    )
    resolved_holds = skew_safe_join(
        holds_with_email, holds.resolve_hold_targets(tables), "record_id"
    )
    return (
        fields.with_counted_notice_titles(resolved_holds, tables)
        .groupBy(*CONFIRMATION_COLUMNS)
        .agg(F.min("recorded_gmt").alias("recorded_gmt"))
    )


def filter_deliverable(confirmations: DataFrame) -> DataFrame:
    """Drop confirmations with a null email address or title."""
    return confirmations.dropna(subset=["email", "title"])


def format_confirmation_line(settings: Settings) -> Column:
    """Format a confirmation as a message line with the trimmed title and its catalog link."""
    return render(
        without_edge_punctuation("title"),
        ": ",
        catalog_link(F.col("bib_num"), settings),
    )


def format_digest_body(lines: Column, settings: Settings) -> Column:
    """Build the message body from a greeting and the confirmation ``lines``."""
    greeting = f"{settings.library_name} has received your hold request.\n\n"
    return render(greeting, "\t", F.array_join(lines["line"], "\n\t"), "\n")


def compose_digests(confirmations: DataFrame, settings: Settings) -> DataFrame:
    """Build one digest per email address, listing its confirmations oldest first.

    ``lines`` contains each body line with its hold timestamp. To handle skew, lines are first
    aggregated and sorted per address and hour. This spreads a high-volume address across tasks,
    and the final aggregation only has to combine the presorted chunks.
    """
    line_struct = F.struct(
        format_confirmation_line(settings).alias("line"), "placed_gmt"
    )
    return (
        filter_deliverable(confirmations)
        .groupBy("email", period_index("placed_gmt", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            collect_ordered(line_struct, ["placed_gmt", "bib_num", "title"]).alias(
                "passage"
            )
        )
        .groupBy("email")
        .agg(F.flatten(collect_ordered(F.col("passage"), ["hour"])).alias("lines"))
        .select(
            "email",
            F.size("lines").cast("bigint").alias("n_holds"),
            F.lit(f"{settings.library_name} Hold Confirmations").alias("subject"),
            format_digest_body(F.col("lines"), settings).alias("body"),
            "lines",
        )
    )


def new_holds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recently placed holds, joined to their titles and patron email addresses.

    Duplicate requests produce a single row. Patrons without an email address are excluded.
    """
    confirmations = confirmations_since(
        Tables.of(spark, source), settings.confirm_since
    )
    return confirmations.select(*CONFIRMATION_COLUMNS)


def hold_confirmation_digests(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Queue one confirmation message per email address for its recently placed holds.

    Patrons who share an address get one combined message. A rerun overwrites the outbox.
    """
    digests = compose_digests(new_holds(spark, source, settings), settings).drop(
        "lines"
    )
    return OutputFolder(spark, out).write_table("confirmation_outbox", digests)
