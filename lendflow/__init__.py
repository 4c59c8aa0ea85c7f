"""Reports, notices, exports and feeds from a library's circulation data, on Apache Spark.

Vocabulary used throughout: a *bib* is a title, an *item* is a physical copy, a *patron* is a
borrower and a *hold* is a reservation. ``245$a`` means subfield ``a`` of MARC field 245.
"""

from lendflow.settings import Settings
from lendflow.sources.tables import Tables

__all__ = ["Settings", "Tables"]
