"""Python reference implementations of the XML-parsing jobs, which cannot be expressed in SQL."""

from __future__ import annotations

from xml.dom import minidom
from xml.parsers.expat import ExpatError

from lendflow.definitions import load_definition, expand_sql
from tests.comparing import connect


def parse_xml(body):
    """Parse an XML document into a DOM, or return None if it is malformed."""
    try:
        return minidom.parseString(body or "")
    except ExpatError:
        return None


def _extract_summary(body):
    document, summary = parse_xml(body), ""
    for summary_field in document.getElementsByTagName("Fld520") if document else []:
        children = [
            node
            for node in summary_field.childNodes
            if isinstance(node, minidom.Element)
        ]
        text, node = "", children[0].firstChild if children else None
        while node is not None and not isinstance(node, minidom.Element):
            text += node.data if isinstance(node, minidom.Text) else ""
            node = node.nextSibling
        if not text:
            break
        summary = text
    return summary


def expected_summaries(folder):
    """Return the expected provider summaries, keyed by ``(id_kind, identifier)``."""
    sql = "SELECT id_kind, identifier, body FROM {{current_responses}} WHERE resource = 'summary'"
    responses = connect(folder).sql(expand_sql(sql)).fetchall()
    return {
        (id_kind, identifier): _extract_summary(body)
        for id_kind, identifier, body in responses
    }


def expected_rss_entries(folder):
    """Return the expected entries of all RSS feeds, sorted by category and position."""
    connection = connect(folder)
    summaries = expected_summaries(folder)
    cover_rows = connection.sql(load_definition("usable_covers")).fetchall()
    cover_urls = {tuple(row[:3]): row[3] for row in cover_rows}
    feed = connection.sql(
        expand_sql("SELECT * EXCLUDE (cataloging_date_gmt) FROM {{new_title_feed}}")
    )
    entries = []
    for (
        category,
        position,
        record_num,
        title,
        author,
        isbn,
        upc,
        summary,
    ) in feed.fetchall():
        link = f"https://catalog.example/record/b{'' if record_num is None else record_num}"
        keys = [("isbn", isbn), ("upc", upc)]
        candidates = [(summary, link)]
        candidates += [
            (summaries.get(key), f"https://notes.example/{key[0]}/{key[1]}")
            for key in keys
        ]
        text, source_url = next((pair for pair in candidates if pair[0]), ("", None))
        truncated = text.rpartition(" ")[0]
        if len(truncated) >= 498:
            text = f"{truncated}... <a href='{source_url}'>read more</a>"
        cover_url = next(
            filter(None, (cover_urls.get(("small", *key)) for key in keys)), None
        )
        img_tag = (
            f'<img src="{cover_url}" align="left" style="margin: 5px;">'
            if cover_url
            else ""
        )
        entry_title = (title or "") + (f" / {author}" if author else "")
        entries.append(
            (category, position, entry_title, link, f"<p>{img_tag}{text}</p>")
        )
    return sorted(entries)
