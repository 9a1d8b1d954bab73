"""Test passages, license notices and URL lists: what is planted is found, the rest is left alone."""

import random
from datetime import datetime
from itertools import combinations

from fleetstream.llm import decontamination, licenses, url_lists
from tests.llm import cases


def test_passages_with_changed_words_are_found(spark):
    rng = random.Random(1)
    items = [cases.sentence(rng, n) for n in (16, 20, 40, 60)]
    texts, want = [], set()
    for n in range(80):
        words = items[n % 4].split()
        if n % 8 >= 4:  # a quoted part
            words = words[-16:]
        changed = rng.sample(range(len(words)), 3 if len(words) <= 20 else 6) if n % 2 else []
        for k in changed:
            words[k] = "other"
        held = max(sum(w != "other" for w in words[k:k + 16]) for k in range(len(words) - 15))
        if held >= 13:
            want.add((n + 1, n % 4))
        texts.append(f"{cases.sentence(rng, n)}. {', '.join(words).upper()}! {cases.sentence(rng, 9)}")
    texts += [cases.sentence(rng, 300), " ".join(items[2].split()[:9]) + " " + cases.sentence(rng, 50)]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(cases.documents(spark, texts), tests).collect()}
    assert got == want
    before, decontamination.BLOCK_SEEDS = decontamination.BLOCK_SEEDS, 100
    try:
        blocks = decontamination.find_overlaps(cases.documents(spark, texts), tests)
        assert {(r.doc_id, r.item_id) for r in blocks.collect()} == want
    finally:
        decontamination.BLOCK_SEEDS = before


def test_short_items_are_found_with_every_change_allowed(spark):
    rng = random.Random(3)
    items = [cases.sentence(rng, n) for n in range(1, 16)]
    texts, want = [], set()
    for n, item in enumerate(items, 1):
        for changes in range(n // 5 + 2):
            for changed in combinations(range(n), changes):
                words = ["other" if k in changed else word for k, word in enumerate(item.split())]
                texts.append(f"before it {' '.join(words)} after it")
                if not changes or n >= 7 and changes <= n // 5:
                    want.add((len(texts), n))
    tests = spark.createDataFrame(list(enumerate(items, 1)), "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(cases.documents(spark, texts), tests).collect()}
    # Single words and pairs also occur by chance.
    assert {(doc, item) for doc, item in got if item > 2} == {(doc, item) for doc, item in want if item > 2}
    assert got >= want


def test_license_notices_are_found(spark):
    rng = random.Random(2)
    texts = [f"{cases.sentence(rng, k)} {notice} {cases.sentence(rng, 7)}" for k, (_, notice) in enumerate(licenses.NOTICES)]
    texts += ["released under the license", cases.sentence(rng, 500), licenses.NOTICES[1][1][:60]]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(cases.documents(spark, texts)).collect()}
    assert got == {(k + 1, name) for k, (name, _) in enumerate(licenses.NOTICES)}


def test_short_statements_and_other_versions_are_found(spark):
    texts = ["All rights reserved.", "(c) 2020 A. B., all rights reserved", "all rights are reserved", "Licensed under CC BY-SA 3.0.",
             "see https://creativecommons.org/licenses/by-nd/2.0/", "Some words first. Eclipse Public License v2.0", "MIT"]
    got = {(r.doc_id, r.license, r.word) for r in licenses.find_licenses(cases.documents(spark, texts)).collect()}
    assert got == {(1, "All-rights-reserved", 0), (2, "All-rights-reserved", 4), (4, "CC-BY-SA-3.0", 2), (5, "CC-BY-ND-2.0", 2),
                   (6, "EPL-2.0", 3)}


def test_versions_of_one_license_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later")
    line = "This work is licensed under the GNU General Public License, version {}."
    texts = [header.format("", 2), header.format("Affero ", 3), header.format("Lesser ", "2.1"), header.format("", 3), line.format(2),
             line.format(3), line.format(2) + " Parts: " + line.format(3), line.split(",")[0], header.split(";")[0] + header.split(";")[1].format("")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(cases.documents(spark, texts)).collect()}
    assert got == {(1, "GPL-2.0"), (2, "AGPL-3.0"), (3, "LGPL-2.1"), (4, "GPL-3.0"), (5, "GPL-2.0"), (6, "GPL-3.0"), (7, "GPL-2.0"),
                   (7, "GPL-3.0"), (8, "GPL"), (9, "GPL")}


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: datetime(2026, 3, d)
    entries = spark.createDataFrame(
        [("bad.org", "spam", True, day(5)), ("bad.org", "spam", False, day(10)), ("bad.org", "spam", True, day(20)),
         ("www.bad.org", "adult", True, day(6)), ("tie.org", "spam", True, day(3)), ("tie.org", "spam", False, day(3)),
         ("bad.org", "spam", True, day(5)), (None, "spam", True, day(1))],
        "domain string, list string, listed boolean, at timestamp")
    captures = [(1, "http://WWW.bad.org/x", day(4)), (2, "http://www.bad.org:80/x", day(5)), (3, "//u@www.bad.org?q", day(7)),
                (4, "http://bad.org", day(10)), (5, "http://bad.org.", day(21)), (6, "http://notbad.org", day(21)),
                (7, None, day(21)), (8, "http://bad.org", None), (9, "http://tie.org", day(4)), (10, "mailto:x", day(4))]
    frame = spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp")
    got = {r.page_id: r for r in url_lists.check_captures(frame, entries).collect()}
    assert {k: r.lists for k, r in got.items() if r.blocked} == {2: ["spam"], 3: ["adult", "spam"], 5: ["spam"]}
    assert len(got) == 10 and got[3].domain == "www.bad.org" and got[5].valid_from == day(20)
    assert url_lists.check_captures(frame, entries.limit(0)).where("blocked").count() == 0


def test_captures_with_one_id_are_judged_apart(spark):
    day = lambda d: datetime(2026, 3, d)
    entries = spark.createDataFrame([("bad.org", "spam", True, day(5))], "domain string, list string, listed boolean, at timestamp")
    captures = [(k, url, day(d)) for k in (1, None) for url, d in (("//bad.org", 4), ("//bad.org", 6), ("//good.org", 6))]
    frame = spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp")
    got = [(r.page_id, r.url, r.fetched_at) for r in url_lists.check_captures(frame, entries).where("blocked").collect()]
    assert sorted(got, key=str) == [(1, "//bad.org", day(6)), (None, "//bad.org", day(6))]
