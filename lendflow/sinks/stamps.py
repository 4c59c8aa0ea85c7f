"""Format and parse date-stamped output names."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps strftime directives to the equivalent Spark datetime patterns.
STRFTIME_TO_SPARK = {"%Y": "yyyy", "%y": "yy", "%m": "MM", "%d": "dd"}


@dataclass(frozen=True)
class DateStamp:
    """An output name pattern of the form ``<prefix><day>``, optionally followed by ``_<part>``."""

    prefix: str
    day_format: str = "%Y%m%d"

    def name(self, day: date) -> str:
        """Format the output name for a date."""
        return self.prefix + day.strftime(self.day_format)

    def day(self, name: str) -> date | None:
        """Parse the date from an output name, or return None if the name does not match."""
        match = re.fullmatch(rf"{re.escape(self.prefix)}([0-9]+)(_[0-9]+)?", name)
        try:
            return (
                datetime.strptime(match[1], self.day_format).date() if match else None
            )
        except ValueError:
            return None

    def name_column(self, date_col: Column | str) -> Column:
        """Format a date column as output names; the column equivalent of ``name``."""
        return F.concat(F.lit(self.prefix), F.date_format(date_col, self._spark_format))

    def day_column(self, name_col: Column | str) -> Column:
        """Parse dates from a column of matching names; the column equivalent of ``day``."""
        digits = F.substring_index(
            F.substr(name_col, F.lit(len(self.prefix) + 1)), "_", 1
        )
        return F.to_date(digits, self._spark_format)

    @property
    def _spark_format(self) -> str:
        return re.sub("%.", lambda match: STRFTIME_TO_SPARK[match[0]], self.day_format)
