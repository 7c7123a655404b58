"""Find licence notices in texts with templates that allow optional and replaceable wording.

A template is written in lower-case words. ``[...]`` may be left out and ``{n}`` stands for one to n
words of any kind, such as a name; all other wording is mandatory and must match word for word.
Templates are compiled into automata over words, which run only where a template's first word stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.common import map_rows

#: Short phrases that are counted wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices of common licences, with their labels.
TEMPLATES = {
    "[released] [licensed] [distributed] under [the terms of] the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files [the software] to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 [the license]": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "neither the name of [the] {8} nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
    "licensed under the gnu [lesser] [affero] general public license [as published by the free software foundation]"
    " [either] version {1}": "gpl-notice",
    "licensed under [the] [a] creative commons {6} license": "creative-commons",
    "licensed under cc by nc [sa] [nd] {1} 0": "cc-by-nc",
    "licensed under cc by sa {1} 0": "cc-by-sa",
    "this work is dedicated to the public domain [by] [its] [author] [authors]": "public-domain",
}

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class WordAutomaton:
    """Accepts word sequences that follow a template. States are bits, so all live ones fit a number."""

    def __init__(self, template: str, label: str, base: bool):
        self.label, self.base = label, base
        self.steps: list[bytes | None] = []  # the word that leads from state i to i + 1; None takes any
        self.skips: list[tuple[int, int]] = []
        opened = 0
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened = len(self.steps)
            elif part == "]":
                self.skips.append((opened, len(self.steps)))
            elif part[0] == "{":
                more = int(part[1:-1])
                self.skips += [(len(self.steps) + i, len(self.steps) + more) for i in range(1, more)]
                self.steps += [None] * more
            else:
                self.steps.append(part.encode())
        self.end = len(self.steps)
        self.mandatory = self.end - sum(1 for i in range(self.end) if any(a <= i < b for a, b in self.skips))
        self.first = self._open(1)
        self.firsts = {self.steps[i] for i in range(self.end) if self.first >> i & 1}

    def _open(self, states: int) -> int:
        for a, b in self.skips:
            if states >> a & 1:
                states |= 1 << b
        return states

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether the template's wording stands in ``words`` from position ``at``."""
        states = self.first
        while states and not states >> self.end & 1:
            if at == len(words):
                return False
            live = (i for i in range(self.end) if states >> i & 1 and self.steps[i] in (None, words[at]))
            states = self._open(reduce(or_, (1 << i + 1 for i in live), 0))
            at += 1
        return bool(states)


def license_notices(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """Scan every whole text for licence phrases and notices, one result row per document.

    Words are runs of letters, digits and non-ASCII characters after A-Z became a-z, numbered from 0.
    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the smallest and
    largest of their starts (null without any), ``base_labels`` and ``labels`` list distinct labels of
    phrases, and of phrases and notices, in order and comma-joined. ``score`` is 0 without a label and
    otherwise ``1 - 0.5 ** n`` for the n mandatory words of the longest wording found.

    A null or empty text has no words, counts of 0 and empty labels; repeated rows each keep their
    row. Other columns are not read, and an empty table gives an empty result.
    """
    automata = [WordAutomaton(t, label, True) for t, label in phrases.items()]
    automata += [WordAutomaton(t, label, False) for t, label in templates.items()]
    by_first: dict[bytes, list[WordAutomaton]] = {}
    for automaton in automata:
        for word in automaton.firsts:
            by_first.setdefault(word, []).append(automaton)

    def scan(text: str | None) -> tuple:
        words = _WORD.findall((text or "").encode().lower())
        places, base, labels, longest = [], set(), set(), 0
        for at in [i for i, word in enumerate(words) if word in by_first]:
            for automaton in by_first[words[at]]:
                if automaton.accepts(words, at):
                    labels.add(automaton.label)
                    longest = max(longest, automaton.mandatory)
                    if automaton.base:
                        places.append(at)
                        base.add(automaton.label)
        edges = (places[0], places[-1]) if places else (None, None)
        return len(words), len(places), *edges, ",".join(sorted(base)), ",".join(sorted(labels)), 1 - 0.5**longest

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = zip(*(scan(x) for x in batch.column("text").to_pylist()))
        columns = [pa.array(x, kind) for x, kind in zip(found, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", "text"),
        convert,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
