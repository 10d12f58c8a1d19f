"""Text operators against brute force, and on held-out documents."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from hitlens.llm import decontamination, jobs, language_id, licenses, near_duplicates, personal_data, quality, toxicity
from hitlens.sources.tables import table

DOCS = "doc_id long, text string, score double"


def test_automaton_accepts_exactly_the_parts():
    chance = random.Random(1)
    for _ in range(60):
        codes = [chance.randint(0, 3) for _ in range(chance.randint(1, 20))]
        table_ = language_id.suffix_automaton(codes, 4)
        parts = {tuple(codes[i:j]) for i in range(len(codes)) for j in range(i + 1, len(codes) + 1)}
        for n in range(1, 5):
            for word in itertools.product((1, 2, 3), repeat=n):
                state = 0
                for c in word:
                    state = table_[state, c] if state >= 0 else -1
                assert (state >= 0) == (word in parts)


def test_language_on_held_out_documents(spark, sf001, odd):
    truth = {r.doc_id: r.lang for r in table(spark, sf001, "documents").collect()}
    held = [r for r in jobs.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    rows = spark.createDataFrame([(1, None, 0.0), (2, "12 %", 0.0), (None, "the of", 0.0)], DOCS)
    found = language_id.identify(rows, language_id.learn(table(spark, odd, "documents"))).collect()
    assert [r.lang_pred for r in found[:2]] == ["und", "und"] and found[2].lang_pred != "und"
    assert language_id.identify(rows, language_id.learn(table(spark, odd, "documents").limit(0))).count() == 3


def test_language_is_learned_from_every_labelled_text(spark):
    chance = random.Random(2)
    made_up = ["".join(chance.choice("abcdefghijklmnop") for _ in range(12)) for _ in range(1200)]
    docs = spark.createDataFrame([(i, w, ["aa", "bb"][i % 2]) for i, w in enumerate(made_up)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert all(found[i] == ["aa", "bb"][i % 2] for i in range(len(made_up)))


def test_texts_in_a_language_not_learned_are_rejected(spark, sf001):
    docs = table(spark, sf001, "documents").where("length(text) > 200").cache()
    for left_out in ("de", "en"):
        model = language_id.learn(docs.where(F.col("lang") != left_out), limited=True)
        kept = docs.groupBy((F.col("lang") == left_out).alias("unknown")).agg(F.avg(language_id.accepted(F.col("text"), model).cast("int")).alias("share"))
        share = {r.unknown: r.share for r in kept.collect()}
        assert share[True] < 0.05 and share[False] == 1


def test_personal_data_equals_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    chance = random.Random(2)
    for _ in range(8000):  # made-up noise
        text = "".join(chance.choice("0123459..@@++ -()ab%") for _ in range(chance.randint(0, 40)))
        want = sorted(((k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])), key=lambda s: (s[1], personal_data.KINDS.index(s[0])))
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE] == want


def test_account_numbers_end_where_their_country_says():
    # Example numbers from the standard's documentation, in made-up sentences.
    for number in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"):
        for after in (" BIC: COBADEFF", " BIC COBADEFFXXX", " 12 EUR", "", ".", " Bank", "\nBIC"):
            assert ("iban", 5, 5 + len(number)) in personal_data.find_spans(f"IBAN {number}{after}")
    assert not [s for s in personal_data.find_spans("IBAN DE88 3704 0044 0532 0130 00 BIC") if s[0] == "iban"]


def test_redaction(spark):
    # Made-up address and key.
    docs = spark.createDataFrame([(1, "ask a.b@c.org now", 1.0), (2, None, 2.0), (3, "", 3.0), (4, 'token = "abcd1234"', 4.0)], DOCS)
    assert [r.text for r in personal_data.without_personal_data(docs).collect()] == ["ask <email> now", None, "", 'token = "<secret>"']


def test_long_secrets_are_redacted_whole():
    token = "ab1.-_" * 200  # made up
    assert personal_data.redact(f"token: {token}, then") == "token: <secret>, then"


def test_secrets_by_their_cues():
    """All secrets are made up."""
    long = "x" * 300
    found = {
        "PASSWORD=hunter22": "PASSWORD=<secret>", "API_KEY=ab12cd34": "API_KEY=<secret>", "Token: ab12cd34": "Token: <secret>", "password: hunter22 now": "password: <secret> now",
        "Authorization: Bearer ab12.cd34": "Authorization: Bearer <secret>", "use ghp_" + "a1B2" * 9 + " here": "use <access_key> here",
        "-----BEGIN RSA PRIVATE KEY-----\nabcd\nEFGH==\n-----END RSA PRIVATE KEY-----": "-----BEGIN RSA PRIVATE KEY-----<private_key>-----END RSA PRIVATE KEY-----",
        f"see https://{long}:{long}@example.org/x": "see <url_login>/x", "The secret: patience.": "The secret: patience.", "a bearer of news": "a bearer of news", "password=letmein": "password=<secret>"}
    assert {text: personal_data.redact(text) for text in found} == found


def test_languages_without_labels_or_with_a_junk_label(spark, sf001):
    docs = table(spark, sf001, "documents")
    no_labels = language_id.learn(docs.withColumn("lang", F.lit(None).cast("string")), limited=True)
    rows = spark.createDataFrame([(1, "some words", 0.0), (2, "12 %", 0.0), (3, None, 0.0), (4, "\U00020000\U00020001", 0.0)], DOCS)
    assert [r.doc_id for r in rows.where(language_id.accepted(F.col("text"), no_labels)).collect()] == [1, 4]
    known = docs.where("length(text) > 200 AND lang <> 'de'")
    junk = "".join(chr(0x4E00 + 7 * i % 9000) for i in range(3000))  # made up
    limits = [language_id.learn(d, limited=True).most_bits for d in (known, known.unionByName(known.limit(1).withColumn("text", F.lit(junk))))]
    assert abs(limits[0] - limits[1]) < 0.1 * limits[0]
    assert language_id.identify(rows, language_id.learn(known)).where("doc_id = 4").first().lang_pred != "und"


class FewAtOnce(language_id.LanguageModel):
    """Fails if many long texts are compared at once."""

    def costs(self, texts):
        assert sum(map(len, texts)) <= 500_000
        return super().costs(texts)


def test_long_texts_are_accepted_a_few_at_a_time(spark):
    learned = language_id.build_model({"aa": ["some words"]})
    model = FewAtOnce(learned.languages, learned.classes, learned.tables, learned.bits)
    texts = spark.createDataFrame([("some words " * 4000,)] * 300, "text string")
    assert texts.where(language_id.accepted(F.col("text"), model)).count() == 300


def sets(text):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = [chance.choice(vocabulary) for _ in range(chance.choice((3, 60, 200)))]
        for _ in range(chance.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(chance.randint(0, 3)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            rows.append((len(rows), " ".join(copy), 0.0))
    rows += [(len(rows), rows[0][1].upper() + "!", 0.0), (len(rows) + 1, None, 0.0), (len(rows) + 2, " ", 0.0)]
    own = {i: sets(t) for i, t, _ in rows}
    linked = {i: [j for j in own if j != i and own[i] and own[j] and len(own[i] & own[j]) >= 0.8 * len(own[i] | own[j])] for i in own}
    root = {i: i for i in own}
    for _ in own:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in own}
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (root[i], len(linked[i])) for i in own}
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == sorted(set(root.values()))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_in_blocks_equal_one_block(spark, monkeypatch):
    words = [f"v{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + [f"x{i}"] + words[i + 1 :]), 0.0) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole == [(i, 0, 39) for i in range(40)]


def test_benchmark_items_are_found_and_others_not(spark, sf001):
    items = [r.text for r in table(spark, sf001, "benchmark").orderBy("item_id").collect()]
    clean = "an ordinary text about nothing in particular that shares no passage with any item at all " * 30
    docs = spark.createDataFrame([(1, clean + items[3] + clean, 0.0), (2, clean, 0.0), (3, None, 0.0), (4, items[5][: len(items[5]) // 2], 0.0)], DOCS)
    benchmark = table(spark, sf001, "benchmark")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, 3)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [2, 3, 4]
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_need_their_words_in_order():
    index = decontamination.BenchmarkIndex([(1, "Capital of France? Paris."), (2, "Name the largest planet of the solar system. Jupiter."), (3, "Who wrote it?")])
    texts = ["Quiz: capital of France? Answer: Paris!", "Of all towns in France, Paris has the most capital.", "Paris is the capital of France.", "paris capital of", None,
             "name the largest planet of the solar system: Jupiter", "it is known who wrote", "And who wrote it?"]
    assert sorted((k, i) for k, i, *_ in index.search(texts)) == [(0, 1), (5, 2), (7, 3)]


def test_toxicity_and_quality_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r for r in table(spark, sf001, "labels").collect()}
    # Insults made up for the test, with letters put in and inflected.
    toxic = [f"plain words here{i} you zorgblat{e} go away{i}" for i in range(40) for e in ("", "s", "ish")]
    clean = [f"plain words here{i} you friend{e} go away{i}" for i in range(40) for e in ("", "s", "ish")]
    scores = toxicity.train(toxic, clean).scores(["what a zorg-blat", "the zorgxblats came", "plain friends", "", None])
    assert (scores[:2] > 0.7).all() and (scores[2:] < 0.5).all()
    spaced = ["what a z o r g b l a t", "z  o  r  g  b  l  a  t", "y o u   z o r g b l a t", "so z - o - r - g - b - l - a - t it is", "f r i e n d", "a b", "z o r"]
    scores = toxicity.train(toxic, clean).scores(spaced)
    assert (scores[:4] > 0.7).all() and (scores[4:] < 0.5).all()
    assert (toxicity.train([], clean).scores(["a", None]) < 0.01).all()
    graded = [r for r in jobs.quality_grades(spark, sf001).collect() if r.doc_id in labels]
    assert np.mean([r.selected == (labels[r.doc_id].quality == 1) for r in graded]) > 0.95
    assert quality.train(["a"], [1]).grades == [1]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.py", "x = 1"), ("a/b/own.py", "# Released under the MIT License\nx"),
        ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/d/y.py", None), ("top.py", ""), (None, "x")], "path string, text string")
    found = {r.path: r.license for r in licenses.file_licenses(files).collect()}
    assert found == {"a/LICENSE": "Apache-2.0", "a/b/c/x.py": "Apache-2.0", "a/b/own.py": "MIT", "a/d/COPYING": "GPL-3.0", "a/d/y.py": "GPL-3.0", "top.py": None, None: None}
    assert licenses.file_licenses(files.where(F.lit(False))).count() == 0


def test_licences_versions_and_clauses_are_told_apart():
    header = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n"
    binary, name = " * 2. Redistributions in binary form must reproduce the above notice.\n", " * 3. Neither the name of the holder nor the names of its contributors may be used.\n"
    gnu = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public\n# License as published by the Free Software Foundation; either version {} of\n# the License, or (at your option) any later version.\n"
    wanted = {
        "/* Copyright (c) 2020, X. All rights reserved.\n *\n * " + header + binary + name: "BSD-3-Clause", header + binary: "BSD-2-Clause", header: "BSD-3-Clause",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0", gnu.format("", "2"): "GPL-2.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1", gnu.format("Affero ", "3"): "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\nUse with the GNU Affero General Public License.": "GPL-3.0", "Released under GPLv3": "GPL-3.0", "Licensed under the GPL.": "GPL",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "CC-BY-NC-SA-3.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "// SPDX-License-Identifier: MIT": "MIT",
        "MIT License\n\nCopyright (c) 2020 X": "MIT", "Licensed under the Foo License, version 3": None, "Licensed under the Foo Public License": None, "my driving license": None,
        "Permission to use, copy, modify, and distribute this software for any\n purpose with or without fee is hereby granted": "ISC", "(c) X, all rights reserved": "proprietary", "the permission is given": None,
    }
    assert {text: licenses.license_of(text)[0] for text in wanted} == wanted
