"""Table schemas for a text corpus."""

from __future__ import annotations

from tallyhouse.schemas import INT, LONG, TEXT, TableSpec, columns

DOCUMENTS = TableSpec(
    "documents", columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
)
LABELS = TableSpec("labels", columns(doc_id=LONG, quality=INT, toxic=INT))
PAGES = TableSpec("pages", columns(page_id=LONG, url=TEXT, html=TEXT))
