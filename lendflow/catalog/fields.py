"""Named attributes in the two long-format tables, ``subfield`` and ``varfield``.

Any attribute may occur several times on a record. The rows of a very large record are never
collected in one place, so they do not have to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.catalog.records import BIB_ID
from lendflow.operators.bloom import BloomFilter
from lendflow.operators.combinations import with_combinations
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.sources.tables import Tables


@dataclass(frozen=True)
class Field:
    """An attribute, defined by a long-format table and the SQL predicate that selects its rows."""

    table: str
    condition: str

    def __or__(self, other: Field) -> Field:
        if other.table != self.table:
            raise ValueError("only fields of the same table can be read together")
        return Field(self.table, f"({self.condition}) OR ({other.condition})")

    @property
    def selects(self) -> Column:
        """Whether a row of the table belongs to this attribute."""
        return F.expr(self.condition)

    @property
    def content(self) -> Column:
        """The table's text column."""
        return F.col("content" if self.table == "subfield" else "field_content")

    @property
    def value(self) -> Column:
        """A row's text if it belongs to this attribute, else null."""
        return F.when(self.selects, self.content)

    def rows(self, tables: Tables) -> DataFrame:
        """Return the attribute's rows with all columns. The filter is pushed down to the scan."""
        return tables[self.table].filter(self.condition)

    def values(self, tables: Tables, name: str, key: str = BIB_ID) -> DataFrame:
        """Return one ``key``, ``name`` row per occurrence, including nulls and duplicates."""
        return self.rows(tables).select("record_id", self.content).toDF(key, name)


# Where the MARC format and the circulation system store each attribute.
LCCN = Field("subfield", "marc_tag = '010' AND tag = 'a'")
ISBN = Field("subfield", "marc_tag = '020' AND tag = 'a'")
ISBN_SUBFIELDS = Field("subfield", "marc_tag = '020'")
SERIAL_MARKER = Field("subfield", "marc_tag = '022'")
UPC = Field("subfield", "marc_tag = '024' AND tag = 'a'")
CALL_NUMBER = Field("subfield", "marc_tag = '092' AND tag = 'a'")
TITLE = Field("subfield", "marc_tag = '245' AND tag = 'a'")
PUBLICATION_DATE = Field("subfield", "marc_tag IN ('260', '264') AND tag = 'c'")
SUMMARY = Field("subfield", "marc_tag = '520' AND tag = 'a'")
SUBJECT = Field("subfield", "marc_tag = '650' AND tag = 'a'")
EMAIL = Field("subfield", "record_type_code = 'p' AND field_type_code = 'z'")
TELEPHONE = Field("subfield", "record_type_code = 'p' AND field_type_code = 't'")
CONTROL_NUMBER = Field("varfield", "marc_tag = '001'")
LCCN_VARFIELD = Field("varfield", "marc_tag = '010'")
CALL_NUMBER_VARFIELD = Field("varfield", "marc_tag = '092'")
BARCODE = Field("varfield", "varfield_type_code = 'b'")
BRIEF_TITLE = Field("varfield", "varfield_type_code = 't' AND marc_tag IS NULL")


def with_fields(
    rows: DataFrame, tables: Tables, facts: DataFrame | None = None, **fields: Field
) -> DataFrame:
    """Add the attributes of each row's bib, with one row per combination and null where missing.

    Each long-format table is scanned once for all attributes. See ``with_combinations`` for ``facts``.
    """

    def read_field_values(table: str) -> DataFrame:
        table_fields = {
            name: field for name, field in fields.items() if field.table == table
        }
        names_sql = ", ".join(
            f"if({field.condition}, '{name}', NULL)"
            for name, field in table_fields.items()
        )
        combined = reduce(or_, table_fields.values())
        attribute = F.expr(f"explode(array({names_sql}))")
        exploded = combined.rows(tables).select(
            "record_id", attribute, combined.content
        )
        return exploded.toDF(BIB_ID, "attribute", "value").filter(
            "attribute IS NOT NULL"
        )

    values = union_by_name(
        map(read_field_values, sorted({field.table for field in fields.values()}))
    )
    return with_combinations(rows, values, BIB_ID, list(fields), facts)


def prefilter_by_bibs(tables: Tables, bibs: DataFrame) -> Tables:
    """Prefilter the long-format tables at scan time with a Bloom filter of the given bibs.

    False positives may remain. Shuffle size then scales with those bibs, not the whole catalogue.
    """
    return tables.sifted(
        BloomFilter(bibs.select(BIB_ID)), subfield="record_id", varfield="record_id"
    )


def get_max_field_values(tables: Tables, **fields: Field) -> DataFrame:
    """Return one row per record that has any of the attributes, with the maximum value of each."""
    rows = reduce(or_, fields.values()).rows(tables)
    return rows.groupBy(F.col("record_id").alias(BIB_ID)).agg(
        *(F.max(field.value).alias(name) for name, field in fields.items())
    )


def with_notice_titles(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``title`` that notices print for each row's bib, once per occurrence.

    Every 245$a is paired with every brief title, which is the fallback when the 245$a is null.
    """
    paired = with_fields(rows, tables, title=TITLE, _brief=BRIEF_TITLE)
    return paired.withColumn("title", F.coalesce("title", "_brief")).drop("_brief")


def with_counted_notice_titles(rows: DataFrame, tables: Tables) -> DataFrame:
    """Like ``with_notice_titles``, but each row represents ``n_titles`` identical occurrences.

    Pairs are counted rather than materialized: a 245$a joins only to its bib's total count of
    brief titles, and only a missing 245$a joins to the individual brief titles.
    """
    full_counts = (
        TITLE.values(tables, "title")
        .groupBy(BIB_ID, "title")
        .agg(F.count("*").alias("_n_full"))
    )
    brief_counts = (
        BRIEF_TITLE.values(tables, "_brief")
        .groupingSets([[BIB_ID, "_brief"], [BIB_ID]], BIB_ID, "_brief")
        .agg(
            F.count("*").alias("_n_brief"),
            (F.grouping("_brief") == 0).alias("_stands_in"),
        )
    )
    with_titles = skew_safe_join(rows, full_counts, BIB_ID, "left").withColumn(
        "_stands_in", F.isnull("title")
    )
    n_full, n_brief = (F.coalesce(count, F.lit(1)) for count in ("_n_full", "_n_brief"))
    return skew_safe_join(
        with_titles, brief_counts, [BIB_ID, "_stands_in"], "left"
    ).select(
        *rows.columns,
        F.coalesce("title", "_brief").alias("title"),
        (n_full * n_brief).alias("n_titles"),
    )
