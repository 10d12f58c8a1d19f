"""Licences of source files: TF-IDF cosine of their licence statements to templates, inherited by folder.

A file's licence is the template closest to its first statement that is close to one. The statement must
name that licence and its clauses, and gives the version. A file without one gets that of the licence
file in its nearest folder upwards, found by joining folder paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Usual statements of common licences, by SPDX identifier; "{}" stands for the version or number of clauses.
TEMPLATES = {
    "Apache-{}": "Licensed under the Apache License",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files. Released under the MIT License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. Released under the ISC License",
    **{f"{short}-{{}}": f"This work is licensed under the GNU {name}General Public License. Released under the {short}. "
       f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by the Free Software Foundation"
       for short, name in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))},
    "BSD-{}-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. Released under the BSD License",
    "MPL-{}": "This Source Code Form is subject to the terms of the Mozilla Public License. Released under the MPL",
    "EPL-{}": "Made available under the terms of the Eclipse Public License. Released under the EPL",
    "EUPL-{}": "European Union Public Licence. Released under the EUPL",
    "CDDL-{}": "Subject to the terms of the Common Development and Distribution License. Released under the CDDL",
    "BSL-{}": "Distributed under the Boost Software License",
    "Artistic-{}": "Licensed under the Artistic License",
    "OFL-{}": "Licensed under the SIL Open Font License",
    "Zlib": "Released under the zlib License",
    "Unlicense": "This is free and unencumbered software released into the public domain. Released under the Unlicense",
    "CC0-{}": "Licensed under CC0. Creative Commons Zero Universal License",
    **{f"CC-{c}-{{}}": f"This work is licensed under a Creative Commons {c} International License. Licensed under CC {c}"
       for c in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
#: A reservation of all rights counts in files that state no licence.
RESERVED = ("proprietary", "all rights reserved")
LEAST = 0.45
#: Names of files that speak for their whole folder.
FOLDER_FILES = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
#: Spellings of names and clauses, each with the word that stands for it. In lower case "mit" is a German word too.
_SPELLINGS = [(re.compile(a), b) for a, b in (
    (r"\bmit\b(?! licen[cs]e)", " "), (r"(?i)licence", "license"), (r"(?i)\b(?:lesser|library) general public license", "lgpl"),
    (r"(?i)\baffero general public license", "agpl"), (r"(?i)\bgeneral public license", "gpl"), (r"(?i)\bmozilla public license", "mpl"),
    (r"(?i)\beclipse public license", "epl"), (r"(?i)\beuropean union public license", "eupl"), (r"(?i)\bcommon development and distribution license", "cddl"),
    (r"(?i)\bboost software license", "bsl"), (r"(?i)\bopen font license", "ofl"), (r"(?i)\bcc0|\bcreative commons zero", "cczero "), (r"(?i)\bcreative commons", "cc"),
    (r"(?i)\battribution", "by"), (r"(?i)\bnon[- ]?commercial", "nc"), (r"(?i)\bshare[- ]?alike", "sa"), (r"(?i)\bno[- ]?deriv[a-z]*", "nd"),
    (r"(?i)(?<=[a-z])v?(?=[0-9])", " "))]
_NAMES = frozenset("apache mit isc gpl lgpl agpl bsd mpl epl eupl cddl bsl artistic ofl zlib unlicense cczero cc".split())
_CLAUSES = re.compile(r"\bcc\W+by((?:\W+(?:nc|sa|nd)\b)*)")
_VERSION = re.compile(r"(?<![\w.])([0-9](?:\.[0-9]+)?)(?![0-9]|\.[0-9])")
#: A line break within a sentence, with the comment signs that begin the next line.
_WRAP = re.compile(r"(?<=[A-Za-z0-9,;]) *\r?\n[ \t*#/;-]*(?=[A-Za-z0-9(])")
_SENTENCE = re.compile(r"(?<=[A-Za-z0-9])\.\s+(?![0-9])")
#: Characters of a long line that are read on either side of a cue.
_AROUND = 400


def plain(text: str) -> str:
    """The text in lower case, with one spelling for each licence name and clause."""
    for spelling, word in _SPELLINGS:
        text = spelling.sub(word, text)
    return text.lower()


def clauses(sentence: str) -> frozenset[str]:
    """What a Creative Commons licence in the plain sentence demands besides attribution."""
    found = _CLAUSES.search(sentence)
    return frozenset(re.findall(r"[a-z]+", found[1])) if found else frozenset()


def terms(text: str) -> set:
    """Words and pairs of neighbouring words, without numbers; each counts once, however often it is repeated."""
    w = re.findall(r"[a-z]+", text)
    return {*w, *zip(w, w[1:])}


@cache
def _index() -> tuple[dict, list[tuple[str, frozenset, frozenset, dict]]]:
    """Rarity of each term among the statements; each statement's licence, names, clauses and unit vector."""
    parts = [(name, clauses(plain(s)), terms(plain(s))) for name, text in TEMPLATES.items() for s in _SENTENCE.split(text)]
    spread = Counter(t for *_, own in parts for t in own)
    rarity = {t: float(np.log(1 + len(parts) / n)) for t, n in spread.items()}
    out = []
    for name, demands, own in parts:
        vector = {t: rarity[t] for t in own}
        size = sum(v * v for v in vector.values()) ** 0.5
        out.append((name, _NAMES & own, demands, {t: v / size for t, v in vector.items()}))
    return rarity, out


@cache
def cues() -> tuple[str, ...]:
    """Words of which every template statement has one: those that account for most letters of the statements come first."""
    left = [s.lower() for text in (*TEMPLATES.values(), RESERVED[1]) for s in _SENTENCE.split(text)]
    words = sorted({w for s in left for w in re.findall(r"[a-z]+", s)})
    out = []
    while left:
        out.append(max(words, key=lambda w: len(w) * sum(w in s for s in left)))
        left = [s for s in left if out[-1] not in s]
    return tuple(out)


@cache
def _cue() -> re.Pattern:
    return re.compile("|".join(cues()), re.IGNORECASE)


def statements(text: str) -> Iterator[str]:
    """Sentences of the lines that speak of licensing; a sentence may run over several lines."""
    small = text.lower()
    if not any(cue in small for cue in cues()):  # most texts have none, which this tells fastest
        return
    text, at = _WRAP.sub(" ", text), 0
    while cue := _cue().search(text, at):
        start, end = text.rfind("\n", at, cue.start()) + 1, text.find("\n", cue.end())
        start, at = max(start, at, cue.start() - _AROUND), min(len(text) if end < 0 else end, cue.end() + _AROUND)
        yield from _SENTENCE.split(text[start:at])


def _conditions(text: str) -> str:
    """Number of clauses of the BSD licence whose conditions are in the text; 3, the usual one, if none are."""
    if re.search(r"(?i)\ball\W+advertising\W+materials\b", text):
        return "4"
    third = re.search(r"(?i)\bneither\W+the\W+names?\b", text)
    return "2" if not third and re.search(r"(?i)\bredistributions\W+in\W+binary\W+form\b", text) else "3"


def _identifier(name: str, named: frozenset, sentence: str, text: str) -> str:
    """``name`` with the version in the sentence, best behind the licence's name; without one if there is none."""
    if name == "BSD-{}-Clause":
        number = re.search(r"\b([1-4])[- ]clause|\b(simplified|freebsd)\b", sentence)
        return name.format((number[1] or "2") if number else _conditions(text))
    behind = max((sentence.find(w) for w in named), default=0)
    version = _VERSION.search(sentence, behind) or _VERSION.search(sentence)
    return name.format(version[1] if "." in version[1] else version[1] + ".0") if version else name.replace("-{}", "")


def license_of(text: str | None) -> tuple[str | None, float]:
    """Licence of the first statement close to a template, and its cosine; (None, 0.0) if none is."""
    rarity, templates = _index()
    reserved = False
    for raw in statements(text or ""):
        sentence = plain(raw)
        words, demands = terms(sentence), clauses(sentence)
        own = {t: rarity[t] for t in words if t in rarity}
        size = sum(v * v for v in own.values()) ** 0.5 or 1.0
        best = max(((sum(v * template.get(t, 0.0) for t, v in own.items()) / size, -k) for k, (_, named, asked, template) in enumerate(templates)
                    if named <= words and ("cc" not in named or asked == demands)), default=(0.0, 0))
        if best[0] >= LEAST:
            name, named, *_ = templates[-best[1]]
            return _identifier(name, named, sentence, text), min(1.0, best[0])
        reserved |= RESERVED[1] in sentence
    return (RESERVED[0], 1.0) if reserved else (None, 0.0)


def file_licenses(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (path, text): path, license, similarity, license_from (the path that states it).

    Null and empty texts state nothing. Of several licence files in a folder the closest counts, then the
    first by name. Files without a licence anywhere above, or without a path, get nulls unless they state one.
    """

    def stated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [license_of(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"path": batch.column("path"), "own": pa.array([f[0] for f in found], pa.string()), "similarity": pa.array([f[1] for f in found], pa.float64())})

    own = files.select("path", "text").mapInArrow(stated, "path string, own string, similarity double")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    speaks = own.where(F.col("own").isNotNull() & F.element_at(F.split("path", "/"), -1).rlike(FOLDER_FILES))
    first = F.row_number().over(Window.partitionBy("folder").orderBy(F.desc("similarity"), "path"))
    by_folder = speaks.withColumn("folder", folder).withColumn("nth", first).where("nth = 1").select(
        "folder", F.struct(F.col("own").alias("license"), "similarity", F.col("path").alias("license_from")).alias("found"))
    steps = F.split("folder", "/")
    above = own.where("path IS NOT NULL").select(folder.alias("folder")).distinct().select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("up"))
    inherited = above.join(by_folder.withColumnRenamed("folder", "up"), "up").groupBy("folder").agg(F.max_by("found", F.length("up")).alias("found"))
    states = F.col("own").isNotNull()
    return own.withColumn("folder", folder).join(inherited, "folder", "left").select(
        "path", F.when(states, F.col("own")).otherwise(F.col("found.license")).alias("license"),
        F.when(states, F.col("similarity")).otherwise(F.col("found.similarity")).alias("similarity"),
        F.when(states, F.col("path")).otherwise(F.col("found.license_from")).alias("license_from"))
