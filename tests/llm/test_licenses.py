"""Licence scans: phrase places against a word-by-word count, rules against sentences they must name."""

import random
import re

from carepulse.llm.license_rules import IDENTIFIERS, NAMED, SENTENCES, rules
from carepulse.llm.licenses import BASE_PHRASES, matches, scan_licenses


def base_of(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_phrases(spark):
    rng = random.Random(8)
    parts = ["cc", "by", "CC-BY", "General", "public", "license", "all rights", "reserved", "All Rights Reserved.", "é", "K", "\x1f",
             "_", "x1", " \n", "ccby", "GNU General Public License, version 3"]
    texts = [None, "", "...", "cc by cc by", "éCC BY", "CC\x00BY", "cc by " * 3000, *("  ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_of(t), t
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert len(rows) == len(texts)


def test_rules_name_the_licence(spark):
    known = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0,licensed", "Released under the MIT License.": "licensed,mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0", "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "This source code form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "a text about a licensed driver": "", "Copyright (c) 2019 the authors": "copyright", "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0"}
    docs = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(known))] == list(known.values())


def sentences_of(pattern):
    """Every sentence that the pattern allows, with one choice for each run of free text."""
    for free, text in ((r"\[a-z \]\{1,60\}|\.\{\d+,\d+\}\?", "x"), (r"\[0-9\]\{2\}", "10"), (r"\[(\w)(\w)\]", r"(\1|\2)"), (r"(\w)\?", r"(\1)?")):
        pattern = re.sub(free, text, pattern)
    choice = re.search(r"\(([^()]*)\)(\?)?", pattern)
    if not choice:
        return [pattern]
    options = choice[1].split("|") + ([""] if choice[2] else [])
    return [s for o in options for s in sentences_of(pattern[:choice.start()] + o + pattern[choice.end():])]


def test_every_rule_finds_its_sentences(spark):
    texts = []
    for line in (SENTENCES + NAMED).split("\n"):
        if line:
            label, _, pattern = re.split(r" \|(?: |$)", line)[:3]
            texts += [(label, s + " license" * (label == "licensed")) for s in sentences_of(pattern)]
            assert all(re.fullmatch(pattern, s) for s in sentences_of(pattern)), pattern
    texts += [(name.lower(), f"// SPDX-License-Identifier: {name}\n") for name in IDENTIFIERS.split()]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs).collect()}
    assert [t for i, t in enumerate(texts) if t[0] not in got[i]] == []


def test_contained_matches_are_dropped(spark):
    rng, found = random.Random(3), rules()
    parts = ["gnu", "gpl", "general public license", "lesser", "version", "v", "2", "0", "3", "spdx license identifier", "only", "bsd", "clause", "clear",
             "licensed under the", "apache license", "creative commons attribution", "share alike", "4", "a"]
    texts = [" " + " ".join(rng.choices(parts, k=rng.randint(1, 30))) + " " for _ in range(150)]
    expected = set()
    for i, text in enumerate(texts):
        spans = [(m.start(), m.end(), r.priority, n) for n, r in enumerate(found) if r.keyword in text
                 for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", text)]
        for b, e, p, n in spans:
            if not any(x <= b and e <= y and q >= p and ((x, y, q) != (b, e, p) or m < n) for x, y, q, m in spans):
                expected.add((i, found[n].label, p, b - 1, e - 1))
    got = matches(spark.createDataFrame(list(enumerate(texts)), "_id long, _words string"), found).collect()
    begin = min(r.begin for r in got) - min(b for *_, b, _ in expected)
    assert {(r._id, r.label, r.priority, r.begin - begin, r.end - begin) for r in got} == expected


def test_every_keyword_is_in_its_pattern():
    found = rules()
    assert len(found) > 200 and len({(r.label, r.pattern) for r in found}) == len(found)
    for r in found:
        plain = re.sub(r"\[.*?\]|[()?|{}]", "", r.pattern)
        assert all(w[:3] in plain for w in r.keyword.split()), r
        re.compile(r.pattern)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
