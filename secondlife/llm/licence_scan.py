"""Licence notices in texts, found by an exact set-similarity join.

A template is a set of words.  Its words are ordered by their frequency in the whole
corpus, rarest first.  A block of text that holds enough of the template must hold one of
its first few words (prefix filter), have enough words itself (length filter), and must
still be able to reach the threshold from where the first common word stands (positional
filter).  Blocks that pass are compared in full, so no block that meets the threshold is
missed.  Blocks for templates are lines, and windows of twice the template's length over the
words of the whole text, so that notices may wrap.  Blocks for phrases are places in the
text, as their words must all stand next to each other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife.llm.texts import add_text_columns

#: Words: digits, letters a-z and every character beyond ASCII, here in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual notices, and characteristic passages of the licences themselves.
TEMPLATES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the bsd 3 clause license": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
    "copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
    "distribute the Work and such Derivative Works in Source or Object form": "apache",
    "You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium, provided "
    "that you conspicuously and appropriately publish on each copy an appropriate copyright notice": "gpl",
    "To \"convey\" a work means any kind of propagation that enables other parties to make or receive copies": "gpl",
    "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
    "General Public License": "lgpl",
    "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A, the "
    "Executable Form of such Source Code Form, and Modifications of such Source Code Form": "mpl",
    "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
}


def text_words(text: str | None) -> list[bytes]:
    """Words of a whole text in order, ASCII letters lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_frequencies(docs: DataFrame, words: set[bytes], text_column: str = "text") -> dict[bytes, int]:
    """In how many of all texts each of ``words`` occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words.intersection(text_words(text)))
        yield pd.DataFrame({"word": list(found.keys()), "docs": list(found.values())})

    texts = docs.select(F.col(text_column).alias("text"))
    rows = texts.mapInPandas(count, "word binary, docs long").groupBy("word").agg(F.sum("docs")).collect()
    return {bytes(word): docs for word, docs in rows}


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str], threshold: float, frequency: dict[bytes, int]):
        rarity = lambda word: (frequency.get(word, 0), word)
        self.blocks: dict[bytes, list[tuple[int, list[bytes], int, str]]] = {}
        self.windows: list[tuple[set[bytes], set[bytes], int, int, str]] = []
        for template, label in templates.items():
            words = sorted(set(text_words(template)), key=rarity)
            needed = max(1, math.ceil(threshold * len(words) - 1e-9))
            prefix = words[:len(words) - needed + 1]
            self.windows.append((set(prefix), set(words), needed, 2 * len(text_words(template)), label))
            for place, word in enumerate(prefix):
                self.blocks.setdefault(word, []).append((place, words, needed, label))
        self.places: dict[bytes, list[tuple[int, list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            words = text_words(phrase)
            rarest = min(words, key=rarity)
            self.places.setdefault(rarest, []).append((words.index(rarest), words, label))
        self.prefixes = self.blocks.keys() | self.places.keys()

    def phrases_in(self, words: list[bytes]) -> list[tuple[int, str]]:
        """Starts and labels of all phrases."""
        return [(n - before, label) for n, word in enumerate(words) if word in self.places
                for before, phrase, label in self.places[word]
                if n >= before and words[n - before:n - before + len(phrase)] == phrase]

    def best_match(self, block: set[bytes]) -> dict[str, float]:
        """Labels whose template the block holds to the threshold, and the share it holds."""
        found: dict[str, float] = {}
        for word in self.blocks.keys() & block:
            for place, words, needed, label in self.blocks[word]:
                if len(block) >= needed and len(words) - place >= needed and (common := len(block.intersection(words))) >= needed:
                    found[label] = max(found.get(label, 0.0), common / len(words))
        return found

    def best_windows(self, words: list[bytes]) -> dict[str, float]:
        """Labels whose template some window of ``words`` holds to the threshold, and the largest share held."""
        found: dict[str, float] = {}
        everything = set(words)
        present = self.blocks.keys() & everything
        for prefix, template, needed, length, label in self.windows:
            if prefix.isdisjoint(present) or len(template & everything) < needed:
                continue
            most, oldest, held = 0, 0, Counter()
            places = [n for n, word in enumerate(words) if word in template]
            for n in places:
                held[words[n]] += 1
                while places[oldest] <= n - length:
                    gone = words[places[oldest]]
                    held[gone] -= 1
                    if not held[gone]:
                        del held[gone]
                    oldest += 1
                most = max(most, len(held))
            if most >= needed:
                found[label] = max(found.get(label, 0.0), most / len(template))
        return found


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  threshold: float = 0.9) -> DataFrame:
    """``docs`` (``text`` and more) with the licences each whole text names; existing columns of the new names are replaced.

    Adds ``n_words, n_base`` (places of phrases), ``first_word, last_word`` (smallest and
    largest start of a phrase, in words from 0; null without any), ``base_labels`` and
    ``labels`` (distinct, sorted, joined by commas; ``labels`` has those of templates too)
    and ``score`` (largest share of a template held, 1 for a phrase, else 0).  Null texts
    count as empty.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    vocabulary = {word for text in [*phrases, *templates] for word in text_words(text)}
    index = TemplateIndex(templates, phrases, threshold, word_frequencies(docs, vocabulary))

    def scan(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            words = text_words(text)
            base, held = [], {}
            if not index.prefixes.isdisjoint(words):
                base = index.phrases_in(words)
                held = index.best_windows(words)
                for line in text.splitlines():
                    for label, share in index.best_match(set(text_words(line))).items():
                        held[label] = max(held.get(label, 0.0), share)
            starts, own = [n for n, _ in base], {label for _, label in base}
            rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(own)),
                         ",".join(sorted(own | held.keys())), 1.0 if base else max(held.values(), default=0.0)))
        return [list(column) for column in zip(*rows, strict=True)] or [[]] * 7

    kinds = {"n_words": T.LongType(), "n_base": T.LongType(), "first_word": T.LongType(), "last_word": T.LongType(),
             "base_labels": T.StringType(), "labels": T.StringType(), "score": T.DoubleType()}
    return add_text_columns(docs, [T.StructField(name, kind) for name, kind in kinds.items()], scan)
