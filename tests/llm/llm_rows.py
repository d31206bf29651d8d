"""Rows of documents made up for these tests."""

from __future__ import annotations

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, start int"


def rows(texts, first=0, source="a"):
    """Rows with columns whose names the operators use themselves."""
    return [(first + i, text, "en", source, len(text or ""), "own", -1) for i, text in enumerate(texts)]
