"""License notices in documents, by phrases and by an exact set-similarity join.

Phrases are found wherever their words stand side by side. Notices are also
found when reworded: a line is a notice if it holds at least ``CONTAINED`` of a
template's distinct words. The join is exact and rarely looks at a line:

- Words are ordered by their frequency in the whole corpus, rarest first. A line
  that holds enough of a template must hold one of the template's few rarest
  words (its prefix), so only lines with such a word are candidates.
- A line of fewer words than the template needs is passed over by its length.
- The template's words before the first shared one are missing for good, so a
  first match far down the order rules the line out by its position.

A notice that is wrapped over lines is found the same way in runs of words that
cross line breaks, but no blank line, and are about as long as the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as W

#: Label and the words that name the license.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: Label and a notice that authors put into their texts.
TEMPLATES = (
    ("agpl", "licensed under the gnu affero general public license version 3"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
CONTAINED = 0.85


def word_hashes(phrase: str) -> np.ndarray:
    return W.split_words(W.large_strings(pa.array([phrase])), W.ALPHANUMERIC).hashes


def line_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many lines of the corpus each word of the vocabulary (ascending hashes) stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for _, texts in W.blocks(batches):
            words = W.split_words(texts, W.ALPHANUMERIC)
            at, known = W.find(vocabulary, words.hashes)
            lines = line_numbers(words)[known]
            total += np.bincount(np.unique(lines * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(np.int64(r["word"]).view(np.uint64)): r["n"] for r in counts.collect()}


def line_numbers(words: W.Words) -> np.ndarray:
    """An ascending number for the line of each word; lines of different texts differ."""
    texts, lines = W.lines_of(words)
    new = np.ones(len(lines), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (lines[1:] != lines[:-1])
    return np.cumsum(new)


def find_phrases(words: W.Words, phrases: tuple) -> tuple[np.ndarray, np.ndarray]:
    """First word of each place where a phrase stands, and the phrase's number, in word order."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    places, which = [], []
    for k, (_, phrase) in enumerate(phrases):
        wanted = word_hashes(phrase)
        at = np.flatnonzero(words.hashes == wanted[0])
        at = at[at + len(wanted) <= len(words.hashes)]
        for j, word in enumerate(wanted[1:], 1):
            at = at[(words.hashes[at + j] == word) & (text[at + j] == text[at])]
        places.append(at)
        which.append(np.full(len(at), k))
    places, which = np.concatenate(places), np.concatenate(which)
    order = np.argsort(places, kind="stable")
    return places[order], which[order]


class TemplateIndex:
    """Templates with their words in corpus order, and an inverted index of their prefixes."""

    def __init__(self, templates: tuple, counts: dict[int, int], contained: float) -> None:
        self.labels = [label for label, _ in templates]
        self.words = [np.array(sorted(set(word_hashes(t).tolist()), key=lambda w: (counts.get(w, 0), w)), dtype=np.uint64) for _, t in templates]
        self.spans = [ceil(len(word_hashes(t)) / contained) for _, t in templates]
        self.needed = [ceil(contained * len(w) - 1e-9) for w in self.words]
        posts = sorted((int(w), k, i) for k, ws in enumerate(self.words) for i, w in enumerate(ws[: len(ws) - self.needed[k] + 1]))
        self.keys = np.unique(np.array([p[0] for p in posts], dtype=np.uint64))
        self.posts = [[(k, i) for w, k, i in posts if w == key] for key in self.keys.tolist()]

    def search(self, words: W.Words) -> list[tuple[int, int, float]]:
        """(First word of the line, template, share contained) for every line that holds enough of a template."""
        at, known = W.find(self.keys, words.hashes)
        hits = np.flatnonzero(known)
        if not len(hits):
            return []
        lines = line_numbers(words)
        first: dict[tuple[int, int], int] = {}
        for line, key in zip(lines[hits].tolist(), at[hits].tolist(), strict=True):
            for k, i in self.posts[key]:
                first[line, k] = min(i, first.get((line, k), i))
        found = []
        for (line, k), i in first.items():
            start, end = np.searchsorted(lines, [line, line + 1])
            if end - start < self.needed[k] or len(self.words[k]) - i < self.needed[k]:
                continue
            shared = np.isin(self.words[k][i:], words.hashes[start:end]).sum()
            if shared >= self.needed[k]:
                found.append((int(start), k, shared / len(self.words[k])))
        return found

    def search_wrapped(self, words: W.Words) -> list[tuple[int, int, float]]:
        """(First word, template, share contained) for runs over several lines that hold enough of a template.

        A template is passed over where another one explains the same words better.
        """
        at, known = W.find(self.keys, words.hashes)
        hits = np.flatnonzero(known)
        if not len(hits):
            return []
        lines, parts = paragraphs(words)
        found: dict[tuple[int, int], float] = {}
        for place, key in zip(hits.tolist(), at[hits].tolist(), strict=True):
            first, last = np.searchsorted(parts, [parts[place], parts[place] + 1]).tolist()
            for k, _ in self.posts[key]:
                span = self.spans[k]
                low, high = max(first, place - span + 1), min(last, place + span)
                if lines[low] == lines[high - 1] or np.isin(self.words[k], words.hashes[low:high]).sum() < self.needed[k]:
                    continue
                runs = [(s, min(s + span, high)) for s in range(low, place + 1)]
                shared, start, end = max((int(np.isin(self.words[k], words.hashes[s:e]).sum()), -s, e) for s, e in runs)
                share = shared / len(self.words[k])
                if shared < self.needed[k] or lines[-start] == lines[end - 1]:
                    continue
                held = self.words[k][np.isin(self.words[k], words.hashes[-start:end])]
                around = words.hashes[max(first, -start - max(self.spans)) : min(last, end + max(self.spans))]
                if not any(np.isin(held, other).all() and np.isin(other, around).mean() > share for other in self.words):
                    found[-start, k] = share
        return [(start, k, share) for (start, k), share in found.items()]


def paragraphs(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Ascending numbers for the line and the paragraph of each word; lines without words part paragraphs."""
    texts, lines = W.lines_of(words)
    new = np.ones(len(lines), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (lines[1:] > lines[:-1] + 1)
    return line_numbers(words), np.cumsum(new)


def scan_licenses(docs: DataFrame, phrases: tuple = PHRASES, templates: tuple = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """The licenses that each row of ``docs`` (``doc_id``, ``text``) names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (where the first and the last of them start, from 0; else null),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices; both sorted
    and joined by commas) and ``score``: 1 with a phrase, else the largest share
    of a notice that a line or a wrapped run of words holds, else 0. Of notices on one line only those with
    the largest share count. Null and empty texts have zeros and empty labels.
    """
    vocabulary = np.unique(np.concatenate([word_hashes(t) for _, t in templates]))
    index = TemplateIndex(templates, line_counts(docs, vocabulary), contained)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            words = W.split_words(texts, W.ALPHANUMERIC)
            base: dict[int, list] = {}
            for place, k in zip(*(x.tolist() for x in find_phrases(words, phrases)), strict=True):
                text = int(np.searchsorted(words.firsts, place, side="right")) - 1
                base.setdefault(text, []).append((place - int(words.firsts[text]), phrases[k][0]))
            lines: dict[int, list] = {}
            for start, k, share in index.search(words):
                lines.setdefault(start, []).append((share, index.labels[k]))
            notices: dict[int, set] = {}
            for start, held in lines.items():
                text = int(np.searchsorted(words.firsts, start, side="right")) - 1
                notices.setdefault(text, set()).update(x for x in held if x[0] == max(held)[0])
            for start, k, share in index.search_wrapped(words):
                text = int(np.searchsorted(words.firsts, start, side="right")) - 1
                notices.setdefault(text, set()).add((share, index.labels[k]))
            rows = []
            for text, n in enumerate(words.counts.tolist()):
                places, more = base.get(text, []), notices.get(text, set())
                names = {label for _, label in places}
                rows.append((n, len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted(names)), ",".join(sorted(names | {x for _, x in more})), 1.0 if places else max((float(s) for s, _ in more), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in every document of the documents table."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
