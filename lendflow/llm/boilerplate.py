"""Removal of boilerplate lines that repeat across a site's pages, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.corpus import WHITE_SPACE, restore_input_columns, alias_input_columns
from lendflow.operators.joins import skew_safe_join


def extract_host(column: str = "url") -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return F.lower(F.try_parse_url(F.col(column), F.lit("HOST")))


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 4,
    with_counts: bool = True,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove from each ``text`` the lines that occur on more than ``max_ratio`` of its host's pages.

    A line must also occur on at least ``min_pages`` pages, so that small sites do not lose all
    their text. Lines are split on ``\\n``, trimmed and compared by 64-bit hash within each host.
    Blank lines are kept. A line counts once per page, but every occurrence is removed. With
    ``copies_count_once``, a host's pages are deduplicated by text before counting, so that copies
    of an article do not cause all its lines to be classified as boilerplate.

    All rows and columns are returned, with ``text`` cleaned. ``with_counts`` adds ``n_lines`` (the
    original count) and ``n_lines_dropped``, replacing any columns of the same name. Each row is a
    page, including duplicates. Null text stays null and has zero lines, a page containing only
    boilerplate becomes empty, and a page with a null host is unchanged. Long texts are processed
    in full, and empty input produces empty output.

    Only hashes are counted, with partial aggregation before the shuffle, so large hosts and common
    lines do not cause skew. Texts are shuffled at most once and are evenly distributed.
    """
    host = F.col(host) if isinstance(host, str) else host
    page_key = F.struct(F.col("doc_id"), F.xxhash64(host, "text").alias("content"))
    aliased_df, original_names = alias_input_columns(
        pages, page=page_key, host=host, lines=F.split("text", "\n")
    )
    pages_with_host = aliased_df.filter(F.col("host").isNotNull())

    page_hashes = pages_with_host.select(
        "host", "page.content", F.array_distinct(_hash_lines()).alias("hashes")
    )
    page_hashes = page_hashes.distinct() if copies_count_once else page_hashes
    boilerplate_lines = _find_boilerplate_lines(page_hashes, max_ratio, min_pages)
    exploded_lines = pages_with_host.select(
        "page", "host", F.posexplode(_hash_lines()).alias("place", "line")
    )
    dropped_indices = (
        skew_safe_join(exploded_lines, boilerplate_lines, ["host", "line"])
        .groupBy("page")
        .agg(F.collect_set("place").alias("dropped"))
    )

    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    retained_indices = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    lines = F.coalesce(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "lines"
    )
    results = {"text": F.array_join(lines, "\n")}
    if with_counts:
        n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
        results |= {
            "n_lines": n_lines.cast("bigint"),
            "n_lines_dropped": n_dropped.cast("bigint"),
        }
    return restore_input_columns(
        aliased_df.join(dropped_indices, "page", "left"), original_names, **results
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each boilerplate line."""
    host_totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_counts = (
        pages.select("host", F.explode_outer("hashes").alias("line"))
        .filter(F.col("line") != F.xxhash64(F.lit("")))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    ratio = F.col("n_pages") / F.col("host_pages")
    return (
        skew_safe_join(line_counts, host_totals, "host")
        .filter(ratio > max_ratio)
        .select("host", "line")
    )


def _hash_lines() -> Column:
    return F.transform(
        "lines", lambda line: F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))
    )
