"""Rows and passages that are easily lost: repeated phrases, repeated and missing ids, and pages that nest deeply."""

from __future__ import annotations

import random
import time
from itertools import combinations

from fleetstream.llm import decontamination, licenses, mixing, simhash
from fleetstream.llm.page_text import render
from tests.llm.cases import SCHEMA, documents, sentence



def rows(spark, held: list[tuple]):
    """Documents from id, text and source."""
    return spark.createDataFrame([(k, text, "en", source, 0, 0.5, "x", 1) for k, text, source in held], SCHEMA)


def test_a_repeated_phrase_hides_no_passage(spark):
    """The last 16 words of the item begin with 12 that stand earlier too; any three of the 16 may be changed."""
    words = sentence(random.Random(8), 40).split()
    phrase, end = words[:12], words[12:16]
    item = [*words[20:25], *phrase, *words[25:40], *phrase, *end]
    texts = []
    for changed in combinations(range(16), 3):
        passage = [*phrase, *end]
        for k in changed:
            passage[k] = "changed"
        texts.append(" ".join(["before", *passage, "after"]))
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    assert decontamination.find_overlaps(documents(spark, texts), tests).count() == len(texts) == 560


def test_leaks_go_by_their_own_text(spark):
    passage = sentence(random.Random(9), 20)
    tests = spark.createDataFrame([(1, passage)], "item_id int, text string")
    docs = rows(spark, [(None, passage, "a"), (1, f"x {passage} y", "a"), (1, "another text", "a"), (None, None, "a"), (2, "", "a")])
    kept = decontamination.remove_overlaps(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == ["(1, 'another text')", "(2, '')", "(None, None)"]


def test_repeated_ids_meet_the_target_of_their_source(spark):
    docs = rows(spark, [(7, f"{sentence(random.Random(k), 12)}", "b") for k in range(20)]
                + [(None, sentence(random.Random(k), 12), "a") for k in range(20)])
    taken = mixing.take_copies(docs)
    counts = {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()}
    assert taken.columns == docs.columns
    # Of 40 texts of equal size, weights of 5 and 2.
    assert counts == {"a": 29, "b": 11}


def test_one_of_repeated_rows_stays(spark):
    text = sentence(random.Random(1), 30)
    docs = rows(spark, [(1, text, "a")] * 5 + [(2, text, "a")] * 2 + [(3, "other words", "b")] + [(None, text, "a")] * 2)
    assert sorted(str(r.doc_id) for r in simhash.keep_one(docs).collect()) == ["1", "3", "None", "None"]


def test_licenses_of_rows_without_an_id(spark):
    mit = "This is licensed under the MIT License."
    docs = rows(spark, [(None, mit, "a"), (None, "no license here", "a"), (4, f"{mit} Go on.", "a")])
    assert sorted(str((r.doc_id, r.license)) for r in licenses.find_licenses(docs).collect()) == ["(4, 'MIT')", "(None, 'MIT')"]


def test_pages_that_nest_deeply_take_seconds():
    begun = time.process_time()
    for part in ("<div>", "</b>", "<p><b>", "<ul><li>", "<li>", "<table><tr><td>"):
        assert render(part * 50_000 + "end").endswith("end")
    assert time.process_time() - begun < 60


def test_numbers_of_lists():
    assert render(f"<ol start={'9' * 5_000}><li>a</ol><ol start=-1><li>b<li>c</ol>") == "1. a\n\n-1. b\n0. c"


def test_wide_cells_keep_columns_aligned():
    page = "<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>"
    assert render(page).split("\n") == ["ab     c", "d   e  f"]


def test_what_can_be_seen():
    assert render("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    hidden = "<div style='visibility: hidden'>no <span style='visibility:visible'>yes <i>too</i></span> no</div> end"
    assert render(hidden).split() == ["yes", "too", "end"]
    assert render("<div style='display:none'>no <b style='visibility:visible'>no</b></div>yes") == "yes"


def test_common_forms_of_notices(spark):
    texts = {"SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
             "Released under the GPLv3": "GPL-3.0", "licensed under the terms of the MIT license": "MIT",
             "MIT License\n\nCopyright (c) 2020 somebody": "MIT", "distributed under the GNU General Public License": "GPL",
             "# SPDX-License-Identifier: LGPL-2.1-only\nimport x": "LGPL-2.1", "You need a license to drive in general, says the public": None,
             "The identifier of the license is unknown; many like the GPL or the terms of other licenses": None}
    found = licenses.find_licenses(documents(spark, list(texts))).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, name) for k, name in enumerate(texts.values(), 1) if name}
