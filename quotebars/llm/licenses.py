"""Licence notices in texts, by Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotebars.llm.text import slices



def _texts(name: str) -> tuple[str, ...]:
    """The whole text of a licence, and its first paragraph where that is used alone."""
    text = (files("quotebars.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
    return (text, text.split("\n\n")[0]) if name in ("MIT", "BSD") else (text,)


_GNU = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
)

#: Notices and whole texts by licence; a text may carry any of those listed for one.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Released under the Apache License 2.0.",
        *_texts("Apache-2.0"),
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        *_texts("MIT"),
    ),
    "BSD": (
        "Released under the BSD License.",
        *_texts("BSD"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
        _GNU.format(":", ",", 3),
        *_texts("GPL-3.0"),
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License, version 2.",
        _GNU.format(";", ";", 2),
        *_texts("GPL-2.0"),
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}

_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def normal_words(text: str) -> list[str]:
    """Words and version numbers of a text in lower case, without punctuation."""
    return _WORD.findall(text.lower())


class Templates:
    """Licence notices, found anywhere in a text.

    The bigrams of a passage include its first and its last word, each paired
    with the edge.
    """

    def __init__(self, notices: dict[str, tuple[str, ...]], least: float) -> None:
        self.least = least
        found = sorted({(name, tuple(words)) for name, texts in notices.items() for text in texts if (words := normal_words(text))})
        self.all = [(name, words, len(set(zip(words, words[1:]))) + 2) for name, words in found]
        self.pairs: dict[tuple[str, str], int] = {}
        for _, words, _ in self.all:
            for pair in zip(words, words[1:]):
                self.pairs.setdefault(pair, len(self.pairs))
        self.holds = np.zeros((len(self.all), len(self.pairs) + 1), bool)  # the last column stands for all other bigrams
        for row, (_, words, _) in zip(self.holds, self.all):
            row[[self.pairs[pair] for pair in zip(words, words[1:])]] = True
        # a passage shares at least so many bigrams with a template, the edges aside
        self.needed = np.array([np.ceil(size * least / (2 - least) - 1e-9) - 2 for _, _, size in self.all])

    def passages(self, text: str) -> list[tuple[int, int, str, float]]:
        """First and last line, licence and score of each matching passage; of those that overlap, the one that agrees most."""
        lines = [normal_words(x) for x in text.split("\n")]
        words = [w for line in lines for w in line]
        if not words:
            return []
        ids = np.array([self.pairs.get(pair, -1) for pair in zip(words, words[1:])], np.int64)
        near = np.flatnonzero(self.holds[:, np.unique(ids)].sum(1) >= self.needed)
        if not len(near):
            return []
        last, before = {}, np.empty(len(ids), np.int64)  # where each bigram stood before
        for k, pair in enumerate(zip(words, words[1:])):
            before[k] = last.get(pair, -1)
            last[pair] = k
        found = [x for t in near.tolist() for x in self._windows(t, words, ids, before)]
        number, taken, out = np.repeat(np.arange(len(lines)), [len(x) for x in lines]), np.zeros(len(words), bool), []
        for _, score, name, start, stop in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if not taken[start:stop].any():
                taken[start:stop] = True
                out.append((int(number[start]), int(number[stop - 1]), name, score, start))
        return [x[:4] for x in sorted(out, key=lambda x: x[4])]

    def _windows(self, t: int, words: list[str], ids: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
        """For each start the closest passage, with shared less other bigrams, score, licence, start and stop."""
        name, own, size = self.all[t]
        hits = self.holds[t][ids]
        most = int(len(own) * (2 - self.least) / self.least) + 1
        heads, tails = (np.fromiter((w == x for w in words), bool, len(words)) for x in (own[0], own[-1]))
        total = np.append(0, np.cumsum(hits))
        places = np.arange(len(words))
        inside = total[np.minimum(places + most - 1, len(ids))] - total[places]
        for start in np.flatnonzero((heads | np.append(hits, False)) & (inside >= self.needed[t])).tolist():
            new = before[start : start + most - 1] < start
            shared = np.append(0, np.cumsum(new & hits[start : start + most - 1])) + heads[start] + tails[start : start + most]
            sizes = np.append(0, np.cumsum(new)) + 2
            scores = 2 * shared / (sizes + size)
            k = int(scores.argmax())
            if scores[k] >= self.least:
                yield int(4 * shared[k] - sizes[k] - size), float(scores[k]), name, start, start + k + 1


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = 0.8) -> DataFrame:
    """``(doc_id, licenses)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``licenses`` lists the passages, wherever they begin and end, whose bigrams
    match a notice with a Dice coefficient of at least ``least``: ``license``, ``score``, ``first_line`` and
    ``last_line`` (from 0), in order of lines.  It is empty for a null text.
    The default notices differ in few words, such as the version, so of matches
    that overlap the one that agrees most counts.
    """
    templates = docs.sparkSession.sparkContext.broadcast(Templates(notices, least))
    key = docs.schema["doc_id"].dataType.simpleString()
    fields = [("license", pa.string()), ("score", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            found = [
                [{"license": name, "score": score, "first_line": a, "last_line": b} for a, b, name, score in templates.value.passages(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], names=["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, licenses array<struct<license: string, score: double, first_line: int, last_line: int>>")
