"""Generate random library data with as many edge cases as the table constraints allow.

Values are sampled from small pools, so ties, duplicates and boundary cases are common. IDs overlap
between record types, public record numbers are not unique, and some events are recorded before
their event time. All text here, including the malformed XML and contact details, is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.library import Library, make_timestamp

PATRONS = range(1, 16)
BIBS = range(14, 70)
ITEMS = range(66, 260)
TEXTS = [
    "",
    " ",
    "/",
    "Dune /",
    "Dune //",
    " Dune. ",
    'He said "no", twice',
    "tab\tand|pipe",
    "line\nbreak\r\nand\rreturn",
    "back\\slash\\",
    "#1 <b>&amp;</b> ]]>",
    "bell\x07 and \x85 and \N{LINE SEPARATOR}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} \N{OWL}",
    "Cafe\N{COMBINING ACUTE ACCENT} \N{FULLWIDTH TILDE}",
    "one two three four",
    "Four, THREE: two one one",
    "one two three four five",
    "one two three four five six",
]
LONG_TEXTS = [
    "x" * 497 + " y",
    "x" * 498 + " y",
    "\N{OWL}" * 600,
    "word " * 150 + "end",
]
SUMMARIES = TEXTS[:12] + LONG_TEXTS
IDENTIFIERS = [
    "",
    "9780306406157",
    "9780306406157 (pbk.)",
    "978-0-306-40615-7",
    "080442957X",
    "080442957x",
    "036000291452",
    "1234567890",
    "hardcover",
]
LOCATIONS = ["", "main", "MAIN", "main ", "m_in", "m\\in", "kids", "kids\nroom", "xkid"]
CALLS = [
    "",
    "FICTION A",
    "fiction",
    "791.457",
    "791.4571",
    "791.4572 A",
    "791.4573",
    "791.4573 A",
]
EMAILS = [
    "",
    "none",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "c@x.example",
    "d@x.example",
]
TELEPHONES = ["", "000-555-0100", "(000) 555 0100", "0005550101", "555-0100"]
BODIES = [
    "",
    "busy",
    "<r/>",
    "<r><Fld520><a>cut off",
    "<r><Fld520><a>first</a></Fld520><Fld520><a>last &amp; best</a></Fld520></r>",
    "<Fld520><a> </a></Fld520>",
    f"<r><Fld520><a>{'long ' * 120}end</a></Fld520><Fld520/><Fld520><a>never</a></Fld520></r>",
]
DUE_DAYS = [-56, -50, -49, -15, -14, -8, -7, -6, -1, 0, 1, 2, 3]
EVENT_DAYS = [-240, -113, -31, -30, -29, -7, -6, -2, -2, -1, -1, 0, 0, 0, 1]
DAY_SECONDS = [0, 0, 1800, 3600, 3600.000001, 5400.000002, 43200, 54240, 86399.999999]
DELAY_SECONDS = [0, 0, 0, 0, 60, 4000, 86400, 172800, 172800.000001, 432000, -864000]


class _RandomSampler(random.Random):
    def maybe(self, pool, nulls=0.12):
        return None if self.random() < nulls else self.choice(pool)

    def most(self, ids):
        return [key for key in ids if self.random() < 0.92]

    def some(self, pool, sample_sizes=(0, 1, 1, 1, 2, 3)):
        return [self.maybe(pool) for _ in range(self.choice(sample_sizes))]

    def instant(self, day_offsets, nulls=0.08):
        return self.maybe(
            [
                make_timestamp(
                    self.choice(day_offsets), seconds=self.choice(DAY_SECONDS)
                )
            ],
            nulls,
        )

    def arrival(self, event_time):
        return (event_time or make_timestamp(-3)) + timedelta(
            seconds=self.choice(DELAY_SECONDS)
        )


def build_edge_case_library(folder: Path, seed: int) -> Library:
    """Build a ``Library`` of edge-case rows from a random seed."""
    library = Library(folder)
    sampler = _RandomSampler(seed)
    for add_rows in (
        _add_records,
        _add_fields,
        _add_events,
        _add_responses,
        _add_returns,
    ):
        add_rows(library, sampler)
    _add_closed_holds(library, sampler)
    _add_rules(library)
    return library


def _add_records(library, dice):
    record_types = {key: dice.choice("pbij") for key in range(1, ITEMS.stop + 3)}
    for code, ids in (("p", PATRONS), ("b", BIBS), ("i", ITEMS)):
        record_types |= dict.fromkeys(dice.most(ids), code)
    for key in dice.most(record_types):
        record_num = dice.choice([key, key, key, key * 97, 7])
        library.add(
            "record_metadata",
            key,
            record_types[key],
            record_num,
            dice.instant(EVENT_DAYS),
        )
    amounts = [Decimal(text) for text in ("0", "0.005", "-0.005", "2.675", "12.344999")]
    for key in dice.most(PATRONS):
        library.add(
            "patron_record", key, dice.maybe([1, 1, 1, 2, 2, 15]), dice.maybe(amounts)
        )
    for key in dice.most(BIBS):
        codes = dice.maybe(["eng", "eng", "ENG", ""]), dice.maybe(
            ["a", "a", "o", "A", ""]
        )
        library.add(
            "bib_record", key, *codes, dice.instant([-400, -30, -29, -5, -5, 0, 3])
        )
    for key in dice.most(BIBS):
        properties = (
            dice.maybe(TEXTS),
            dice.maybe(TEXTS[:4], 0.4),
            dice.maybe(["a", "", " "]),
        )
        library.add("bib_record_property", key, *properties)
    for key in dice.most(ITEMS):
        codes = dice.maybe(LOCATIONS), dice.maybe("----!!tmw"), dice.maybe([0, 1])
        library.add("item_record", key, key, *codes)
    for item in ITEMS:
        for bib in {
            dice.choice(BIBS[5:]) for _ in range(dice.choice([0, *[1] * 9, 2]))
        } - {item}:
            library.link(bib, item, dice.maybe([0, 0, 0, 0, 1], 0.05))
    library.link(ITEMS[1], ITEMS[1])


def _add_fields(library, dice):
    years = ["c2013.", "[2014]", "2012", "12014", ""]
    common_subfields = {
        "245$a": TEXTS,
        "092$a": CALLS,
        "260$c": years,
        "264$c": years,
        "520$a": SUMMARIES,
    }
    lccns = ["n1", " n1 ", "n2", " "]
    rare_subfields = {
        "020$q": IDENTIFIERS,
        "022$y": ["1"],
        "010$a": lccns,
        "260$a": years,
    }
    for bib in BIBS:
        for name, pool in {
            **common_subfields,
            "024$a": IDENTIFIERS,
            "650$a": TEXTS,
        }.items():
            library.subfield(bib, name, *dice.some(pool))
        library.subfield(bib, "020$a", *dice.some(IDENTIFIERS, (0, 1, 1, 2)))
        for name, pool in rare_subfields.items():
            library.subfield(bib, name, *dice.some(pool, (0, 0, 0, 0, 1, 2)))
        raw_fields = [
            "|aDune /|b",
            "||aDune /||",
            "|",
            "|\N{OWL}x",
            "n1",
            f"{bib // 2} ",
            "",
        ]
        for marc_tag in ("001", "010", "092", "245", None):
            for content in dice.some(raw_fields if marc_tag else TEXTS, (0, 0, 1, 2)):
                library.add("varfield", bib, dice.maybe("ttb"), marc_tag, content)
    for item in ITEMS:
        barcodes = [f"3 {item:08d}", f"3{item:08d}", f"3{item - 1:08d} "]
        for barcode in dice.some([*barcodes, "\N{OWL}" * 9, " " * 10, ""]):
            library.add("varfield", item, "b", None, barcode)
    for patron in PATRONS:
        for code, pool in (("z", EMAILS), ("t", TELEPHONES)):
            for contact in dice.some(pool):
                library.add(
                    "subfield", patron, dice.maybe("p", 0.05), code, None, None, contact
                )


def _add_events(library, dice):
    patrons = [*PATRONS, *list(PATRONS[:3]) * 3, 999]
    for item in dice.sample([*ITEMS, BIBS[9], 998], 130):
        checkout_at = dice.instant(EVENT_DAYS)
        due_at = dice.instant(DUE_DAYS)
        loan_terms = dice.maybe([1, 2]), dice.maybe([0, 1])
        library.add(
            "checkout",
            item,
            dice.maybe(patrons),
            checkout_at,
            due_at,
            *loan_terms,
            dice.arrival(checkout_at),
        )
    record_ids = [*BIBS, *BIBS, *ITEMS[:120], *[BIBS[20]] * 30, 997]
    for key in dice.sample(range(-50, 5000), 500):
        placed_at = dice.instant(EVENT_DAYS)
        request = dice.maybe(patrons), dice.maybe(record_ids), placed_at
        state = (
            dice.maybe([False] * 6 + [True]),
            dice.maybe("0000bi"),
            dice.maybe(LOCATIONS),
        )
        library.add("hold_request", key, *request, *state, dice.arrival(placed_at))
        if dice.random() < 0.1:
            library.add(
                "hold_request", key + 2**62, *request, *state, dice.arrival(placed_at)
            )


def _add_responses(library, dice):
    for resource in ("cover_small", "cover_medium", "summary"):
        for id_kind in ("isbn", "upc"):
            for identifier in IDENTIFIERS:
                for n_bytes in dice.some([43, 100, 101, 4000]):
                    body = (
                        dice.maybe(BODIES + BODIES[4:])
                        if resource == "summary"
                        else None
                    )
                    age = dice.choice([1, 14, 14.001])
                    library.response(
                        resource, id_kind, identifier, n_bytes, body, age=age
                    )
    library.rows["provider_response"] += library.rows["provider_response"][::7]


def _add_returns(library, dice):
    days = [-400, -181, -180, -100, -50, -49, -43, -8, -6, 0, 1]
    for _ in range(250):
        checkout_at = dice.instant(days)
        due_at = dice.instant(days)
        returned_at = dice.instant(days, nulls=0)
        library.returned(
            dice.choice(ITEMS[:120]),
            dice.maybe(PATRONS),
            checkout_at,
            returned_at,
            due=due_at,
        )
    library.rows["loan_history"] += library.rows["loan_history"][::9]


def _add_closed_holds(library, dice):
    days = [-181, -180, -150, -149, -30, -29, -6, -2, 0, 1]
    outcomes = [
        "collected",
        "collected",
        "expired",
        "cancelled",
        "Collected",
        "open",
        "",
    ]
    for key in range(400):
        record_id = dice.maybe([*BIBS, *ITEMS[:120], *[BIBS[20]] * 30, 997])
        request = (
            dice.maybe(PATRONS),
            record_id,
            dice.instant(days),
            dice.maybe([False] * 6 + [True]),
        )
        fulfillment = (
            dice.maybe(LOCATIONS),
            dice.maybe([record_id, *ITEMS[:2]]),
            dice.instant(days),
        )
        library.add(
            "hold_history",
            key,
            *request,
            *fulfillment,
            make_timestamp(),
            dice.maybe(outcomes),
        )


def _add_rules(library):
    call_range = {"call_low": "791.4571", "call_high": "791.4573"}
    library.rule(
        "everything", list_kind="isbn", feed_days=5, feed_label="A & <B>\x01\n"
    )
    library.rule(
        "shelves/ü +%20", list_kind="upc", location_like=["%kid%", "m_in", None]
    )
    library.rule(
        "_backslash", location_like=["m\\in"], exempt_like="kids%", feed_days=0
    )
    library.rule(
        "", list_kind="isbn", language_is="eng", format_not="o", no_serials=True
    )
    library.rule("nowhere", list_kind="upc", location_like=[])
    library.rule("novels", call_test="prefix", call_low="FICTION", format_is="a")
    library.rule(
        "inside", call_test="inside", feed_days=None, list_kind="isbn", **call_range
    )
    library.rule("outside", call_test="outside", feed_days=500, **call_range)
    library.rule(
        "half open", call_test="outside", call_high="791.4573", list_kind="other"
    )
    library.rule("no bound", call_test="prefix")
    library.rule("unknown test", call_test="between", **call_range)
    library.rule("no feed", feed_days=None, exempt_like="m%")
