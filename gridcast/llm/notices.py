"""Search for short licence notices, with a few errors allowed.

Texts are reduced to lower-case words. Base phrases are counted exactly. For
the longer notices, the pigeonhole principle finds candidates: cut a notice in
one part more than it may have errors, and one part must occur unchanged. An
Aho-Corasick automaton finds all parts of all notices in one pass; around each
hit, the ``regex`` library's bounded-error matching confirms the notice and
reports its span and edits. The few words that tell licences apart, such as
versions, must match exactly: one error would turn one licence into another.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession

from gridcast.llm import texts

#: Phrases that are counted exactly, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that may have errors, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: What tells a licence from its relatives: words that must stand in a notice without any error.
TELLING = {
    "apache-2.0": ("apache", "2 0"), "gpl-3.0": ("gnu general", "3"), "gpl-2.0": ("gnu general", "2"), "lgpl": ("lesser",),
    "mit-notice": ("mit",), "cc-by-sa-4.0": ("cc by sa 4 0",), "cc-by-nc-4.0": ("cc by nc 4 0",), "cc-by-4.0": ("cc by 4 0",),
}
#: One error for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

#: ASCII letters in lower case, digits and all bytes of other characters stay;
#: the rest parts words.
KEPT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Match:
    label: str
    first_word: int
    last_word: int
    edits: int
    score: float


def folded(text: bytes) -> tuple[int, bytes]:
    """The number of words, and the words with one space around each."""
    words = text.translate(KEPT).split()
    return len(words), b" " + b" ".join(words) + b" "


def phrase_starts(text: bytes, phrase: bytes) -> list[int]:
    """The word positions at which ``phrase`` starts."""
    out, at, word, since = [], text.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += text.count(b" ", since, at)
        since = at
        out.append(word)
        at = text.find(b" " + phrase + b" ", at + 1)
    return out


class NoticeFinder:
    def __init__(self, notices: dict[str, str], telling: dict[str, tuple[str, ...]] = TELLING):
        self.patterns = []
        self.telling = {label: [f" {words} ".encode() for words in all_] for label, all_ in telling.items()}
        seeds: dict[bytes, list[tuple[int, int]]] = {}
        for i, (notice, label) in enumerate(notices.items()):
            body = notice.encode()
            errors = len(body) // CHARACTERS_PER_ERROR
            cuts = [round(k * len(body) / (errors + 1)) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(body[start:end], []).append((i, start))
            # Best match first, so that the reported errors are the fewest.
            self.patterns.append((label, len(body), errors, regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(body), errors))))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed.decode("latin-1"), (len(seed), places))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> list[Match]:
        """The notices in folded ``text``; where several overlap, the one with
        the best score."""
        windows: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(text.decode("latin-1")):
            for i, offset in places:
                _, length, errors, _ = self.patterns[i]
                start = max(0, end + 1 - size - offset - errors)
                stop = start + length + 2 * errors
                spans = windows.setdefault(i, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][0] = min(start, spans[-1][0])
                    spans[-1][1] = max(stop, spans[-1][1])
                else:
                    spans.append([start, stop])
        out = []
        for i, spans in windows.items():
            label, length, errors, pattern = self.patterns[i]
            while spans:
                start, stop = spans.pop()
                # Too short a part cannot hold the notice, even with errors.
                if stop - start < length - errors or not (found := pattern.search(text, start, stop)):
                    continue
                # The best match may have less exact ones on both sides.
                spans += [[start, found.start()], [found.end(), stop]]
                whole = text[text.rfind(b" ", 0, found.start() + 1) : text.find(b" ", found.end() - 1) + 1]
                if not all(words in whole for words in self.telling.get(label, ())):
                    continue
                edits = sum(found.fuzzy_counts)
                first = text.count(b" ", 0, found.start() + 1) - 1 + (text[found.start() : found.start() + 1] == b" ")
                last = text.count(b" ", 0, found.end()) - 1
                out.append(Match(label, max(first, 0), last, edits, 1 - edits / length))
        best: list[Match] = []
        for match in sorted(out, key=lambda m: (-m.score, m.first_word, m.label)):
            if all(match.last_word < m.first_word or match.first_word > m.last_word for m in best):
                best.append(match)
        return sorted(best, key=lambda m: m.first_word)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
         telling: dict[str, tuple[str, ...]] = TELLING) -> DataFrame:
    """For each whole text, its phrases, notices (with spans and edits) and
    score: 1 with an exact phrase, else the best notice's share of unchanged
    characters, 0 without any. Null counts as empty, and repeated rows give
    repeated results. ``telling`` has the words of a label's notices that allow no errors."""
    coded = {p.encode(): label for p, label in phrases.items()}

    def work(batches):
        finder = NoticeFinder(notices, telling)
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")
        for batch in batches:
            out = {k: [] for k in names}
            for body in batch.column(1).to_pylist():
                n_words, text = folded(body)
                places = {label: phrase_starts(text, phrase) for phrase, label in coded.items() if phrase in text}
                starts = [s for found in places.values() for s in found]
                base = sorted(label for label, found in places.items() if found)
                matches = finder.find(text)
                row = (
                    n_words, len(starts), min(starts, default=None), max(starts, default=None), ",".join(base),
                    ",".join(sorted({*base, *(m.label for m in matches)})),
                    1.0 if starts else max((m.score for m in matches), default=0.0),
                    [(m.label, m.first_word, m.last_word, m.edits) for m in matches],
                )
                for values, value in zip(out.values(), row):
                    values.append(value)
            out["notices"] = [[dict(zip(("label", "first_word", "last_word", "edits"), m)) for m in ms] for ms in out["notices"]]
            yield {"doc_id": batch.column(0), **out}

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: bigint, last_word: bigint, edits: int>>"
    )
    return texts.map_batches(docs.select("doc_id", texts.as_bytes("text").alias("text")), schema, work)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(texts.table(spark, data_dir, "documents"))
