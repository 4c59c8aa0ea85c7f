"""Builder for small input tables. All names, addresses and numbers in the tests are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendflow.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(30,6)": pa.decimal128(30, 6),
    "array<string>": pa.list_(pa.string()),
}


def make_timestamp(days: float = 0, **offset: float) -> datetime:
    """Return a UTC timestamp relative to the start of the default business day, 2014-06-30."""
    return datetime(2014, 6, 30, tzinfo=UTC) + timedelta(days=days, **offset)


def read_data_files(folder: str) -> list[str]:
    """Return the exact contents of each data file in a folder, sorted by file name."""
    return [
        path.read_bytes().decode() for path in sorted(Path(folder).glob("[!._]*.*"))
    ]


class Library:
    """Test data builder for the input tables. A record's public number defaults to its ID."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = {table: [] for table in SCHEMAS}
        self._ids = count(1)
        self._saves = count(1)

    def add(self, table, *values, **named_values):
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        assert named_values.keys() <= set(columns)
        self.rows[table].append(dict(zip(columns, values, strict=False)) | named_values)

    def subfield(self, record_id, field_spec, *contents):
        marc_tag, tag = field_spec.split("$")
        for content in contents:
            self.add("subfield", record_id, "b", None, marc_tag, tag, content)

    def patron(self, patron_id, *emails, ptype=1, owed="0"):
        self.add("patron_record", patron_id, ptype, Decimal(owed))
        self.add("record_metadata", patron_id, "p", patron_id, make_timestamp(-100))
        for email in emails:
            self.add("subfield", patron_id, "p", "z", None, None, email)

    def bib(
        self,
        bib_id,
        title="Title",
        *,
        author=None,
        bcode2="a",
        age=1,
        year="c2014.",
        isbn=None,
    ):
        self.add(
            "bib_record",
            bib_id,
            "eng",
            bcode2,
            None if age is None else make_timestamp(-age),
        )
        self.add("bib_record_property", bib_id, title, author, bcode2)
        self.add("record_metadata", bib_id, "b", bib_id, make_timestamp(-100))
        self.subfield(bib_id, "245$a", title)
        self.subfield(bib_id, "260$c", year)
        if isbn is not None:
            self.subfield(bib_id, "020$a", isbn)

    def item(
        self,
        item_id,
        bib_id=None,
        *,
        location="main",
        status="-",
        barcode=None,
        updated=-100,
    ):
        self.add("item_record", item_id, item_id, location, status, 1)
        self.add("record_metadata", item_id, "i", item_id, make_timestamp(updated))
        self.add("varfield", item_id, "b", None, barcode or f"3 {item_id:010d}")
        if bib_id is not None:
            self.link(bib_id, item_id)

    def link(self, bib_id, item, order=0):
        self.add("bib_record_item_record_link", bib_id, item, order)

    def loan(self, item, patron_id, *, out=None, due=None, recorded=None):
        out = out or make_timestamp(hours=10)
        self.add(
            "checkout",
            item,
            patron_id,
            out,
            due or make_timestamp(21),
            1,
            0,
            recorded or out,
        )

    def returned(self, item, patron_id, out, returned_at, *, due=None):
        self.add(
            "loan_history",
            next(self._ids),
            item,
            patron_id,
            out,
            due,
            returned_at,
            1,
            0,
        )

    def hold(
        self, patron_id, record_id, *, placed=None, recorded=None, ill=False, status="0"
    ):
        hold_id = next(self._ids)
        placed = placed or make_timestamp(hours=9)
        recorded_at = recorded or placed
        self.add(
            "hold_request",
            hold_id,
            patron_id,
            record_id,
            placed,
            ill,
            status,
            "desk",
            recorded_at,
        )
        return hold_id

    def closed_hold(
        self, record_id, placed, ready_at=None, *, item=None, outcome="collected"
    ):
        request = (next(self._ids), None, record_id, placed, False, "desk")
        self.add("hold_history", *request, item, ready_at, make_timestamp(), outcome)

    def response(self, resource, id_kind, identifier, n_bytes=500, body=None, *, age=1):
        request = (resource, id_kind, identifier)
        self.add(
            "provider_response",
            next(self._ids),
            *request,
            make_timestamp(-age),
            n_bytes,
            body,
        )

    def rule(self, category, **columns):
        self.add(
            "category_rule",
            category,
            **{"feed_days": 30, "no_serials": False, **columns},
        )

    def save(self) -> str:
        """Write a Parquet snapshot of the tables to a new folder and return its path."""
        folder = self.folder / f"state{next(self._saves)}"
        folder.mkdir(parents=True)
        for table, rows in self.rows.items():
            columns = (column.split() for column in SCHEMAS[table].split(", "))
            schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns})
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet"
            )
        return str(folder)
