"""Licence names and notices in texts, found by where their rarest words stand.

Each template is indexed by its words that are rarest in the documents, with
their positions.  Where a text's words agree on a template's place, that place
is checked for the template's key phrases.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.batches import WORD_BYTES, add_columns, slices, utf8_bytes


@dataclass(frozen=True)
class Template:
    """A licence text and the phrases that every copy of it must hold; none means the whole text."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Names as they stand in prose.
NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

#: Notices that projects put into their files, and what can't be missing from them.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so",
             ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
             "http://www.apache.org/licenses/LICENSE-2.0",
             ("except in compliance with the license", "apache org licenses")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
             "any later version", ("is free software", "gnu general public license")),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation", ("gnu lesser general public license",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met",
             ("redistribution and use in source and binary forms", "following conditions are met")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
             ("for any purpose with or without fee is hereby granted",)),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
             "was not distributed with this file, You can obtain one at", ("mozilla public license",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
    Template("cc-by", "Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    Template("cc-by", "Licensed under CC BY 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

#: A quarter of a template's words are indexed, though no more than this, and half of those must agree on its place.
RAREST = 8


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def document_frequencies(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs; those that occur in none are missing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                data, ends = utf8_bytes(part["text"])
                raw = data.tobytes().translate(WORD_BYTES)
                for a, b in zip(ends.tolist(), ends[1:].tolist()):
                    seen.update(words.intersection(raw[a:b].split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select(docs[text].alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Index:
    """Templates by the positions of their rarest words."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[bytes, int]):
        self.templates = templates
        self.words = [words_of(t.text) for t in templates]
        self.phrases = [[b" %s " % b" ".join(words_of(p)) for p in t.phrases] for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, words in enumerate(self.words):
            order = sorted(set(words), key=lambda w: (frequencies.get(w, 0), w))
            rare = set(order[:min(RAREST, -(-len(words) // 4))])
            places = [i for i, w in enumerate(words) if w in rare]
            for i in places:
                self.postings[words[i]].append((k, i))
            self.needed.append(-(-len(places) // 2) if templates[k].phrases else len(places))

    def find(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """(template, first word, end, share of the template's words) of every match, by place.

        A template with key phrases may have lost or gained a tenth of its words;
        one without must stand as it is.
        """
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.postings:
                for k, i in self.postings[word]:
                    places[k].append((at - i, i))
        found = []
        for k, votes in places.items():
            if len(votes) < self.needed[k]:
                continue
            slack = len(self.words[k]) // 10 if self.phrases[k] else 0
            votes.sort()
            low, agreeing, last = 0, Counter(), None
            for start, i in votes:
                agreeing[i] += 1
                while votes[low][0] < start - slack:
                    gone = votes[low][1]
                    agreeing[gone] -= 1
                    if not agreeing[gone]:
                        del agreeing[gone]
                    low += 1
                if len(agreeing) >= self.needed[k] and (last is None or start - last > slack):
                    share = self.verify(k, words[max(0, start - slack):max(0, start + len(self.words[k]) + slack)])
                    if share:
                        last = start
                        found.append((k, max(0, start), min(len(words), start + len(self.words[k])), share))
        return sorted(found, key=lambda f: (f[1], f[0]))

    def verify(self, k: int, part: list[bytes]) -> float:
        """The share of template ``k``'s words that ``part`` of a text holds; 0 if it isn't a copy."""
        own = self.words[k]
        if not self.phrases[k]:
            return float(part == own)
        line = b" %s " % b" ".join(part)
        return sum((Counter(part) & Counter(own)).values()) / len(own) if all(p in line for p in self.phrases[k]) else 0.0


FIELDS = "n_words bigint, licences array<struct<template:int,label:string,start:int,end:int,share:double>>"


def find_licences(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = NAMES + NOTICES,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``licences``: every licence name and notice of a text, by place.

    ``start`` and ``end`` (exclusive) count words from 0, and ``share`` is the
    part of the template's words that is there.  Words are lower-case letters,
    digits and non-ASCII characters.  Null and empty texts have no words, and
    long ones are searched to their end.  The templates' word frequencies come
    from all of ``docs``, which is therefore read twice.
    """
    index = Index(templates, document_frequencies(docs, {w for t in templates for w in words_of(t.text)}, text))
    kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("share", pa.float64())]))

    def compute(texts: pa.Array) -> list:
        data, ends = utf8_bytes(texts)
        raw = data.tobytes().translate(WORD_BYTES)
        counts, found = [], []
        for a, b in zip(ends.tolist(), ends[1:].tolist()):
            words = raw[a:b].split()
            counts.append(len(words))
            found.append([{"template": k, "label": templates[k].label, "start": i, "end": j, "share": share}
                          for k, i, j, share in index.find(words)])
        return [pa.array(counts, pa.int64()), pa.array(found, kind)]

    return add_columns(docs, text, FIELDS, lambda: compute, keep)
