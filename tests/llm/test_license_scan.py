from __future__ import annotations

import random
import re
import time
from re import _parser

from pyspark.sql import functions as F

from trailmap.llm.license_scan import PHRASES, RULES, Rule, detect_licenses, document_licenses, required_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def base_places(text):
    words = WORD.findall(lower(text))
    places = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


def check(row, text):
    n, places = base_places(text)
    labels = {label for _, label in places}
    assert (row.n_words, row.n_base) == (n, len(places))
    assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
    assert row.base_labels == ",".join(sorted(labels))
    assert labels <= set(row.labels.split(",")) if labels else True
    assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_table_equals_a_scan_of_words(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = document_licenses(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        check(r, texts[r.doc_id])


def test_odd_texts(spark, tmp_path):
    # made-up license lines: repeats, odd separators, capitals outside ASCII, long texts
    texts = [None, "", " .-", "CC-BY cc by cc by", "cc byte", "Ünited All\x00rights—reserved all RIGHTS reserved",
             "all rights reserved " * 700, "x GNU General Public License, version 3", "cc by"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    for r in document_licenses(spark, str(tmp_path)).collect():
        check(r, texts[r.doc_id])


def test_stronger_detections_suppress_what_they_contain(spark):
    assert len(RULES) > 200
    texts = {
        "Released under the MIT License.": {("mit", 0, 5)},
        "SPDX-License-Identifier: Apache-2.0": {("apache-2.0", 0, 6)},
        "licensed under the GNU General Public License version 3": {("gpl-3.0", 0, 9), ("gpl", 4, 7)},
        "the mit licence and a license: isc": {("mit", 0, 3), ("isc", 5, 7)},
        "a summit": set(),
    }
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, detections string").withColumn("n_words", F.lit(1))
    for r in detect_licenses(df).collect():
        assert {(d.label, d.start, d.end) for d in r.detections} == texts[r.text], r


def test_thousands_of_matches_in_one_text(spark):
    # made-up notice; a time limit that comparing all matches with each other would exceed
    n = 20_000
    df = spark.createDataFrame([("Copyright 2020 all rights reserved, MIT license. " * n,)], "text string")
    start = time.monotonic()
    (row,) = detect_licenses(df).collect()
    assert time.monotonic() - start < 60
    found = sorted((d.start, d.end, d.label) for d in row.detections)
    one = [(0, 2, "copyright"), (2, 5, "reserved"), (5, 7, "mit")]
    assert found == [(7 * i + a, 7 * i + b, label) for i in range(n) for a, b, label in one]


def plainly_kept(found):
    """All detections against all others: a stronger or an equally strong longer one suppresses what it contains."""
    return [
        d for d in found
        if not any(o[0] <= d[0] and o[1] >= d[1] and (o[2], o[1] - o[0] if o[2] == d[2] else 0) > (d[2], d[1] - d[0] if o[2] == d[2] else 0)
                   for o in found)
    ]


def test_suppression_equals_comparing_all(spark):
    rng = random.Random(5)
    words = "a b c d".split()
    phrases = sorted({" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(40)})
    rules = [Rule(f"{p}/{i}", p.split()[0], p, i % 5, 0.5) for i, p in enumerate(phrases)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    for r in detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), rules).collect():
        found = []
        for rule in rules:
            for m in re.finditer(f" {rule.pattern}(?= )", f" {r.text} "):
                start = m.start() and f" {r.text} "[: m.start()].count(" ")
                found.append((start, start + len(rule.pattern.split()), rule.priority, rule.label))
        assert sorted((d.start, d.end, d.priority, d.label) for d in r.detections) == sorted(plainly_kept(found))


def made(parts, rng):
    """A text that a parsed pattern matches."""
    out = ""
    for op, what in parts:
        name = str(op)
        if name == "LITERAL":
            out += chr(what)
        elif name == "IN":
            kind, value = rng.choice(what)
            out += {"LITERAL": lambda: chr(value), "RANGE": lambda: chr(rng.randint(*value)), "CATEGORY": lambda: "“"}[str(kind)]()
        elif name == "BRANCH":
            out += made(rng.choice(what[1]), rng)
        elif name == "SUBPATTERN":
            out += made(what[3], rng)
        else:
            assert name == "MAX_REPEAT", name
            out += "".join(made(what[2], rng) for _ in range(rng.randint(what[0], min(what[1], 9))))
    return out


def test_keywords_let_every_match_pass():
    rng = random.Random(3)
    for rule in RULES:
        parts = _parser.parse(rule.pattern)
        for _ in range(60):
            text = made(parts, rng)
            assert re.fullmatch(rule.pattern, text) and required_text(rule.keyword) in f" {text} ", (rule, text)


def test_versions_joined_to_names(spark):
    texts = {"Licensed under GPLv2": "gpl-2.0", "licensed under the GPLv3.": "gpl-3.0", "License: AGPLv3": "agpl-3.0",
             "released under LGPLv3": "lgpl-3.0", "under the GPL2 license": "gpl-2.0"}
    for r in detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert {d.label for d in r.detections} == {texts[r.text]}, r


def test_license_texts_headers_and_titles(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
    gpl = """# you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by
    # the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    texts = {
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""": {"mit"},
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the “Software”), to deal with the Software without restriction""": {"ncsa"},
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""": {"isc"},
        bsd[:160]: {"bsd"},
        f"{bsd} THIS SOFTWARE IS PROVIDED": {"bsd-2-clause"},
        f"{bsd} 3. Neither the name of the copyright holder": {"bsd-3-clause"},
        gpl.format("", 2): {"gpl-2.0", "gpl"},
        gpl.format("", 3): {"gpl-3.0", "gpl"},
        gpl.format("Lesser ", "2.1"): {"lgpl-2.1", "gpl"},
        "Apache License, Version 2.0": {"apache-2.0"},
        "Apache License v2.0": {"apache-2.0"},
        "Mozilla Public License Version 2.0": {"mpl-2.0"},
        "see https://creativecommons.org/licenses/by-nc/4.0/": {"cc-by-nc-4.0"},
        "an apache is a helicopter, and permission is granted": set(),
    }
    for r in detect_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert {d.label for d in r.detections} == texts[r.text], r
