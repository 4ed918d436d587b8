"""Operators that learn, on the sample tables and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir

from attackscope.llm.language_mix import document_languages, learn_languages
from attackscope.llm.license_scan import NOTICES, license_notices
from attackscope.llm.quality_score import held_out, quality_scores


@pytest.fixture(scope="module")
def tables(spark):
    path = data_dir("sf0.01")
    return {name: spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels")}


def test_quality_of_held_out_documents(spark, tables):
    scored = quality_scores(tables["documents"], tables["labels"]).join(tables["labels"], "doc_id").where("held_out")
    right = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.95
    assert scored.where("score < 0 or score > 1 or score is null").count() == 0


def test_scores_without_labels(documents, tables):
    docs = documents([None, "", "a b c", "a b c"])
    assert {r.score for r in quality_scores(docs, tables["labels"].limit(0)).collect()} == {0.5}


def test_language_of_held_out_documents(tables):
    docs = tables["documents"]
    found = document_languages(docs, learn_languages(docs.where(~held_out()))).join(docs.select("doc_id", "lang"), "doc_id").where(held_out())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_mixed_and_wordless_texts(documents):
    english, german = "the cat and the dog were in the garden ", "der hund und die katze waren im garten "
    model = learn_languages(documents([(english * 20, "en", ""), (german * 20, "de", ""), ("x", None, "")]))
    texts = [english * 3, german * 9 + english * 3, None, "", "12 -- 3", "。、", "Ü", german.upper() * 400]
    rows = sorted(document_languages(documents(texts), model).collect())
    assert [r.lang_pred for r in rows[:6]] == ["en", "de", "und", "und", "und", "und"] and rows[7].lang_pred == "de"
    assert rows[6].lang_pred != "und"
    assert set(rows[0].languages) == {"en"} and rows[1].languages["de"] == pytest.approx(0.75, abs=0.1)
    assert document_languages(documents(["hello"]), learn_languages(documents([]))).first().lang_pred == "und"


def test_notices_are_found_wherever_they_stand(documents):
    filler = "nothing to see here at all " * 40
    notices = [(name, text) for name, own in NOTICES.items() for text in own]
    texts = [f"{filler[: n % 40 * 5]} {text.upper()} {filler}" for n, (_, text) in enumerate(notices)]
    texts += [None, "", "MIT", "released under the", filler, f" {filler} ".join(text for _, text in notices), "Released under the MPL License today"]
    docs = documents(texts).union(documents(texts).limit(1))
    found = {(r.doc_id, r.license): r.similarity for r in license_notices(docs).collect()}
    last = len(notices) + 5
    versioned = [name for name in NOTICES if not any(other.startswith(f"{name}-") for other in NOTICES)]
    assert found == {**{(i, name): 1.0 for i, (name, _) in enumerate(notices)}, **{(last, name): 1.0 for name in versioned}}
    assert license_notices(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_notices(docs, {"empty": "--"})


def test_short_tags_are_found_exactly(documents):
    filler = "some words of a source file " * 9
    wanted = {
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# SPDX-License-Identifier: MIT-0": {"MIT-0"},
        f"{filler} SPDX-License-Identifier: (MIT OR Unlicense) {filler}": {"MIT"},
        f"{filler} Released under GPLv3. {filler}": {"GPL-3.0"},
        "published under the LGPLv3": {"LGPL-3.0"},
        "MIT License\n\nCopyright (c) some year": {"MIT"},
        "SPDX License: see the MIT identifier": set(),
        "SPDX-License-Identifier:": set(),
        "it came under GPLv4": set(),
    }
    rows = license_notices(documents(list(wanted))).collect()
    assert {(r.doc_id, r.license, r.similarity) for r in rows} == {(i, name, 1.0) for i, names in enumerate(wanted.values()) for name in names}
    own = license_notices(documents(["Free to use, they say", "free for use"]), {"short": "free to use", "one": "say"}).collect()
    assert sorted((r.doc_id, r.license) for r in own) == [(0, "one"), (0, "short")]


def test_usual_wordings_name_their_licence(documents):
    header = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {} as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution. {}
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
    third = """3. Neither the name of the company nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    wanted = {
        "Licensed under the MIT License": "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "MIT",
        header.format("General Public License", 3): "GPL-3.0",
        header.format("General Public License", 2): "GPL-2.0",
        header.format("Lesser General Public License", 3): "LGPL-3.0",
        header.format("Affero General Public License", 3): "AGPL-3.0",
        bsd.format(""): "BSD-2-Clause",
        bsd.format(third): "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    found = [(r.doc_id, r.license) for r in license_notices(documents(list(wanted))).collect()]
    assert sorted(found) == list(enumerate(wanted.values()))
