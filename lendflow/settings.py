"""Run configuration, including the business date and lending policy."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta
from pathlib import Path

from lendflow.errors import LendflowError
from lendflow.functions.dates import start_of_day


@dataclass(frozen=True)
class Settings:
    """All job parameters other than the input tables.

    No job reads the system clock, so runs are reproducible for any date. The defaults describe the
    example library; a deployment overrides them in a TOML file.
    """

    as_of: date = date(2014, 6, 30)

    # Names and URLs that appear in messages and feeds.
    library_name: str = "Example Library"
    catalog_url: str = "https://catalog.example"
    record_path: str = "/record/b{id}"
    # Feeds use the library's mirrors of covers and summaries unless link_to_provider is set.
    link_to_provider: bool = False
    covers_url: str = "https://covers.example"
    notes_url: str = "https://notes.example"
    # The library's identifier in partner file names and upload directories.
    partner_code: str = "Example"

    # Provider URL templates by resource and identifier type. {id} is the identifier placeholder.
    cover_small_isbn_url: str = (
        "https://books.example/index.aspx?isbn={id}/SC.GIF&client=demo"
    )
    cover_medium_isbn_url: str = (
        "https://books.example/index.aspx?isbn={id}/MC.gif&client=demo"
    )
    summary_isbn_url: str = (
        "https://books.example/index.aspx?isbn={id}/summary.xml&client=demo"
    )
    cover_small_upc_url: str = (
        "https://media.example/index.php?isbn=/sc.gif&client=demo&upc={id}"
    )
    cover_medium_upc_url: str = (
        "https://media.example/index.php?isbn=/mc.gif&client=demo&upc={id}"
    )
    summary_upc_url: str = (
        "https://media.example/index.php?isbn=/avsummary.xml&client=demo&upc={id}"
    )
    read_more_isbn_url: str = (
        "https://books.example/index.aspx?isbn={id}/summary.html&client=demo"
    )
    read_more_upc_url: str = (
        "https://media.example/index.php?isbn=/avsummary.html&client=demo&upc={id}"
    )

    # Lending policy.
    hold_limit: int = 15
    institution_ptype: int = 15
    overdue_weeks: int = 7
    renewal_days_ahead: int = 2
    patrons_per_copy: int = 2
    min_barcode_length: int = 10

    # New-title lists and feeds.
    publication_years: tuple[int, ...] = (2013, 2014)
    list_length: int = 20
    summary_length: int = 498
    placeholder_bytes: int = 100
    refetch_after_days: int = 14

    # Lookback windows, and the allowed lateness for streaming events.
    confirmation_days: int = 3
    recent_days: int = 7
    history_days: int = 30
    review_days: int = 181
    report_months: int = 6
    lateness_hours: int = 48

    # Buckets per snapshot table. Defaults to the shuffle partition count; 0 disables bucketing.
    snapshot_buckets: int | None = None
    # A stream's checkpoint fixes its number of state partitions, so size this for future growth.
    state_partitions: int = 8
    # The number of input batches in each run of a replay.
    replay_loads: tuple[int, ...] = (2, 1)

    # These fixes change the outputs that existing consumers receive, so all are opt-in.
    include_idle_locations: bool = False
    true_hold_counts: bool = False
    ignore_feed_exemptions: bool = False
    cap_feed_summaries: bool = False
    list_isbn_subfield_only: bool = False
    clock_24_hours: bool = False

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read settings from a TOML file whose keys are the field names."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = values.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise LendflowError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )

    def last_days(self, count: int) -> list[date]:
        """Return the ``count`` dates up to and including the business date, oldest first."""
        return [
            self.as_of - timedelta(days=offset) for offset in reversed(range(count))
        ]

    @property
    def history(self) -> list[date]:
        """The dates that backfills cover."""
        return self.last_days(self.history_days)

    @property
    def month_starts(self) -> list[date]:
        """The first day of each report month, followed by the first day of the next month."""
        next_month_index = 12 * self.as_of.year + self.as_of.month
        months = range(next_month_index - self.report_months, next_month_index + 1)
        return [date(month // 12, month % 12 + 1, 1) for month in months]

    @property
    def recent_since(self) -> datetime:
        """The inclusive start of the ``recent_days`` lookback window."""
        return start_of_day(self.last_days(self.recent_days)[0])

    @property
    def review_since(self) -> datetime:
        """The inclusive start of the review window for returned loans, six months by default."""
        return start_of_day(self.last_days(self.review_days)[0])

    @property
    def confirm_since(self) -> datetime:
        """The cutoff timestamp: holds placed after it still need a confirmation."""
        return start_of_day(self.last_days(self.confirmation_days)[0])


DEFAULTS = Settings()
