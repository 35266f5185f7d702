"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position
it follows its output links to every piece that ends there, and each of them
may relax the best way to reach the position.

What "best" means depends on the vocabulary. In a unigram vocabulary it is the
highest sum of piece scores. In a byte-pair vocabulary the scores are merge
ranks, whose sum means nothing: there a piece may follow another only if the
merges would leave the two apart. Exactly one chain of such pieces reaches each
position, and it is the vocabulary's own encoding of the text so far.
"""

from __future__ import annotations

import functools
import os
from array import array
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import texts

SPACE_MARK = "▁"
# What an encoder remembers, about 100 MB: it lives as long as its Python process.
WORDS_KEPT = 200_000  # twice: the newest ones and those before them
PAIRS_KEPT = 200_000


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces with scores by id, the ids of the 256 byte pieces (or none), and
    the id of the unknown piece."""

    scores: dict[str, tuple[int, float]]
    decoded: list[bytes]
    byte_ids: tuple[int, ...]
    unknown: int
    merges: bool
    prefix: bool


def load(path: str) -> Vocabulary:
    """Read a model file whose normaliser leaves text as it is."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only vocabularies with the identity normaliser are supported")
    kinds = proto.ModelProto.SentencePiece
    scores, decoded, byte_ids, unknown = {}, [], [0] * 256, 0
    for i, piece in enumerate(model.pieces):
        text = b""
        if piece.type == kinds.BYTE:
            value = int(piece.piece[1:-1], 16)
            byte_ids[value], text = i, bytes([value])
        elif piece.type == kinds.UNKNOWN:
            unknown, text = i, model.trainer_spec.unk_surface.encode()
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            scores[piece.piece] = i, piece.score
            text = piece.piece.replace(SPACE_MARK, " ").encode()
        decoded.append(text)
    return Vocabulary(
        scores, decoded, tuple(byte_ids) if model.trainer_spec.byte_fallback else (), unknown,
        model.trainer_spec.model_type == model.trainer_spec.BPE, rules.add_dummy_prefix,
    )


class Encoder:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, (i, score) in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), piece, {}, score))
        self.automaton.make_automaton()
        self.unknown_score = min((s for _, s in vocabulary.scores.values()), default=0.0) - 10.0
        # Where no piece has a space after another character, no piece spans
        # the start of a word, and words can be encoded one by one.
        self.by_word = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in vocabulary.scores)
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.characters = {p for p in vocabulary.scores if len(p) == 1}
        self.n_pairs = 0
        self.edges: dict[tuple[str, int], list[tuple[str, float, float]] | None] = {}

    def merge(self, text: str) -> tuple[list[str], list[str]]:
        """The symbols left when the best-ranked merges are done in turn, and
        the two halves of the last merge."""
        symbols, scores, halves = list(text), self.vocabulary.scores, []
        while True:
            best = None
            for i in range(len(symbols) - 1):
                found = scores.get(symbols[i] + symbols[i + 1])
                if found and (best is None or found[1] > best[0]):
                    best = found[1], i
            if best is None:
                return symbols, halves
            i = best[1]
            halves = symbols[i : i + 2]
            symbols[i : i + 2] = ["".join(halves)]

    def edge(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """The symbols that stood at one side of ``piece`` while it was merged:
        each with the rank that formed it and the rank that consumed it. None
        if the merges did not go from better to worse ranks."""
        key = piece, side
        if key in self.edges:
            return self.edges[key]
        out, symbol, until = [], piece, -np.inf
        while True:
            symbols, halves = self.merge(symbol)
            if len(symbols) > 1:
                out = None
                break
            formed = self.vocabulary.scores[symbol][1] if len(symbol) > 1 else np.inf
            if formed <= until:
                out = None
                break
            out.append((symbol, formed, until))
            if len(symbol) == 1:
                break
            symbol, until = halves[side], formed
        self.edges[key] = out
        return out

    def apart(self, left: str, right: str, after: dict[str, bool]) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two pieces.

        ``after`` holds what is known of ``right`` after other pieces.
        """
        known = after.get(left)
        if known is None:
            if self.n_pairs > PAIRS_KEPT:
                for _, _, pairs, _ in self.automaton.values():
                    pairs.clear()
                self.n_pairs = 0
            self.n_pairs += 1
            known = after[left] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """They do unless two symbols that met at the border had a better rank
        together than each had with its neighbour on the other side."""
        ends = self.edge(left, 1) if left else []
        starts = self.edge(right, 0)
        if ends is None or starts is None:
            return self.merge(left + right)[0] == [p for p in (left, right) if p]
        scores = self.vocabulary.scores
        for x, x_from, x_to in ends:
            for y, y_from, y_to in starts:
                joined = scores.get(x + y)
                # Equal ranks are the same piece twice; the one further left merges first.
                if joined and joined[1] > x_to and joined[1] >= y_to and max(x_to, y_to) < min(x_from, y_from):
                    return False
        return True

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters without a piece stay alone."""
        last = self.last_merged(text) if self.vocabulary.merges else self.last_best(text)
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def last_merged(self, text: str) -> list[str]:
        """For each prefix of ``text``, the last piece the merges give it."""
        last: list = [None] * len(text) + [""]  # by end; what ends before 0 is at -1
        if not self.characters.issuperset(text):
            return self.last_merged_slowly(text, last)
        for end, (size, piece, after, _) in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - size]
                fits = after.get(before)
                if fits or fits is None and self.apart(before, piece, after):
                    last[end] = piece
        return last[-1:] + last[:-1]

    def last_merged_slowly(self, text: str, last: list) -> list[str]:
        """The same for a text with characters that no piece explains."""
        done = 0
        for end, (size, piece, after, _) in self.automaton.iter(text):
            for at in range(done, end):
                last[at] = last[at] or text[at]
            done = end
            if last[end] is None and self.apart(last[end - size], piece, after):
                last[end] = piece
        for at in range(done, len(text)):
            last[at] = last[at] or text[at]
        return last[-1:] + last[:-1]

    def last_best(self, text: str) -> list[str]:
        """For each prefix of ``text``, the last piece of its best-scored path.

        A character that is no piece itself can be crossed at a low score.
        """
        n = len(text)
        scores = self.vocabulary.scores
        best, last = [-np.inf] * (n + 1), [""] * (n + 1)
        best[0] = 0.0

        def cross(upto: int) -> None:
            at = upto - 1
            if text[at] not in scores and best[at] + self.unknown_score > best[upto]:
                best[upto], last[upto] = best[at] + self.unknown_score, text[at]

        done = 1
        for end, (size, piece, _, score) in self.automaton.iter(text):
            while done <= end:
                cross(done)
                done += 1
            if best[end + 1 - size] + score > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - size] + score, piece
        for at in range(done, n + 1):
            cross(at)
        return last

    def ids(self, pieces: list[str]) -> bytes:
        v, out = self.vocabulary, array("i")
        for piece in pieces:
            if piece in v.scores:
                out.append(v.scores[piece][0])
            elif v.byte_ids:
                out.extend(v.byte_ids[b] for b in piece.encode())
            elif not out or out[-1] != v.unknown:
                out.append(v.unknown)
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of ``text`` as 32-bit integers."""
        if not text:
            return np.empty(0, dtype=np.int32)
        text = (" " * self.vocabulary.prefix + text).replace(SPACE_MARK, " ")
        if not self.by_word:
            return np.frombuffer(self.ids(self.split(text.replace(" ", SPACE_MARK))), dtype=np.int32)
        # A word takes the spaces before it; n spaces leave n - 1 empty parts.
        first, *parts = text.split(" ")
        out = [self.ids(self.split(first))] if first else []
        seen, spaces = self.words.get, 1
        for part in parts:
            if not part:
                spaces += 1
            elif spaces == 1:
                out.append(seen(part) or self.word(part))
            else:
                out.append(self.ids(self.split(SPACE_MARK * spaces + part)))
                spaces = 1
        if spaces > 1:
            out.append(self.ids(self.split(SPACE_MARK * (spaces - 1))))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def word(self, word: str) -> bytes:
        """The ids of a word after one space, kept for the next time.

        When the newest words are many, they replace the older ones. Words that
        are met again move back to the newest, so common ones are never lost."""
        ids = self.words.get(word) or self.older_words.get(word) or self.ids(self.split(SPACE_MARK + word))
        if len(word) < 64:
            if len(self.words) >= WORDS_KEPT:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: exact, but for U+2581, which reads as a space."""
        raw = b"".join(map(self.vocabulary.decoded.__getitem__, ids.tolist()))
        return raw[self.vocabulary.prefix :].decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per Python process, so that tasks reuse what it has seen."""
    return Encoder(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, piece_ids and n_pieces of each whole text, and whether decoding
    the ids gives the text back. Null counts as empty and has no pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one entry per piece of the file

    def work(batches):
        encoder = shared_encoder(shared.value)
        for batch in batches:
            bodies = batch.column(1).to_pylist()
            ids = [encoder.encode(t) for t in bodies]
            yield {
                "doc_id": batch.column(0), "piece_ids": ids, "n_pieces": [len(i) for i in ids],
                "round_trip": [encoder.decode(i) == t for i, t in zip(ids, bodies)],
            }

    schema = "doc_id bigint, piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return texts.map_batches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), schema, work)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    docs = texts.table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, load(path or default_vocabulary()))
