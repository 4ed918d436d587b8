from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts or (text, lang, source) rows made up for a test."""

    def build(rows, start=0):
        full = [(r, "en", "web") if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame([(start + i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(full)], DOCUMENTS)

    return build
