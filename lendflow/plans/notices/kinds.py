"""Notice folders, output names and columns expected by the messaging service."""

from __future__ import annotations

from dataclasses import dataclass

from lendflow.sinks.stamps import DateStamp


@dataclass(frozen=True)
class NoticeKind:
    """Delivery folder, output name pattern and column layout for one kind of notice."""

    folder: str
    stamp: DateStamp
    columns: tuple[str, ...]


PICKUP_COLUMNS = ("title", "last_update", "item_no", "patron_no", "pickup_location")
LOAN_COLUMNS = (
    "patron_no",
    "item_barcode",
    "title",
    "due_date",
    "item_no",
    "money_owed",
    "loan_rule",
    "item_holds",
    "bib_holds",
    "renewals",
    "bib_no",
)

PICKUP = NoticeKind("Holds", DateStamp("holds", "%m%d%y"), PICKUP_COLUMNS)
OVERDUE = NoticeKind("Overdue", DateStamp("overdue", "%m%d%y"), LOAN_COLUMNS)
RENEWAL = NoticeKind("Renew", DateStamp("renew", "%m%d%y"), LOAN_COLUMNS)
KINDS = (PICKUP, OVERDUE, RENEWAL)
