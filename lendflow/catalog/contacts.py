"""Patron contact details: email addresses and telephone numbers."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.catalog.fields import EMAIL, TELEPHONE
from lendflow.catalog.records import PATRON_ID, get_patrons
from lendflow.operators.components import edges_from_rare_keys
from lendflow.operators.joins import skew_safe_join
from lendflow.sources.tables import Tables

TELEPHONE_DIGITS = 10
# A contact shared by more patrons than this is a placeholder, such as the library's own number.
MAX_PATRONS_PER_CONTACT = 10


def raw_emails(tables: Tables) -> DataFrame:
    """Return each patron's distinct ``email`` values, without normalization."""
    return EMAIL.values(tables, "email", PATRON_ID).distinct()


def get_valid_contacts(tables: Tables) -> DataFrame:
    """Return each patron's distinct plausible emails and telephone numbers as ``contact``.

    Emails are trimmed and ASCII-lowercased. Telephone numbers are stripped of non-digits.
    """
    email = F.translate(
        F.trim(EMAIL.value), string.ascii_uppercase, string.ascii_lowercase
    )
    digits = F.regexp_replace(TELEPHONE.value, "[^0-9]", "")
    contact = F.when(email.contains("@"), email).when(
        F.length(digits) == TELEPHONE_DIGITS, digits
    )
    rows = (EMAIL | TELEPHONE).rows(tables)
    return (
        rows.select("record_id", contact).toDF(PATRON_ID, "contact").dropna().distinct()
    )


def get_personal_contacts(tables: Tables) -> DataFrame:
    """Return one row per known patron and valid contact, excluding placeholders.

    ``parent`` is the lowest patron id with that contact.
    """
    contacts = skew_safe_join(
        get_valid_contacts(tables), get_patrons(tables), PATRON_ID, "left_semi"
    )
    return edges_from_rare_keys(
        contacts, PATRON_ID, ["contact"], MAX_PATRONS_PER_CONTACT
    )
