"""Packing of documents into training sequences of a fixed length.

A document is its token ids and one id that ends it. Only documents longer
than a sequence are cut. How pieces of equal length are arranged doesn't depend
on which pieces they are, so the arrangement is worked out from the number of
pieces of each length, at most one number per possible length:

1. Martello and Toth's reduction: wherever one set of pieces is provably at
   least as good as every other set that could share a sequence with a given
   piece, that sequence is settled and its pieces leave the problem.
2. Best fit, longest pieces first, for those that remain.

The arrangement is a short list of blocks, each for a run of pieces of one
length. A piece finds its block by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import session
from gridcast.llm import texts

SEQUENCE_LENGTH = 4096
END_ID = 1
# Texts that are split into words at the same time.
ROWS_AT_ONCE = 1000
# Words whose ids a Python process remembers, about 60 MB.
WORDS_KEPT = 300_000
# A control character that no word of letters holds.
WORD_END = b"\x01"
# Between a letter or digit and punctuation other than an apostrophe.
PART_END = r"([a-z0-9])([!-&(-/:-@\[-`{-~])"
# Pieces of one length that one task numbers.
ROWS_PER_BUCKET = 50_000
# Bits for the number of a piece among those of its length.
NUMBER_BITS = 48


def is_plain(word: str) -> bool:
    """Whether ``word`` is letters that neither lower case nor composition changes."""
    return word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)


def word_merger(model: dict):
    """The byte-pair merges of a tokenizer file for single words, and for each id
    whether it ends a word.

    The file marks a word's last byte by a suffix. Here that is one more byte,
    WORD_END, which the merges of lowest rank join to the byte before it.
    """
    import tiktoken

    # Files write printable bytes as themselves and the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(set(merged)):
        raise ValueError("only vocabularies with ids in the order of their merges are supported")
    suffix, ranks, last = model["end_of_word_suffix"], {}, np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
    for token, i in model["vocab"].items():
        last[i] = len(token) > len(suffix) and token.endswith(suffix)
        ranks[bytes(byte_of[c] for c in (token.removesuffix(suffix) if last[i] else token)) + WORD_END * bool(last[i])] = i
    end = WORD_END.decode()
    return tiktoken.Encoding("words", pat_str=f"[^{end}]*{end}", mergeable_ranks=ranks, special_tokens={}), last


class WordEncoder:
    """Token ids of texts under a vocabulary that ignores case and never joins words.

    Tokens end at white space, and between a letter or digit and most
    punctuation. Each part is encoded once and remembered.
    """

    def __init__(self, vocabulary: str):
        # Spark's tasks already use all cores; threads of one task would only wait for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        parts = [i for part in ("ab", "1", "c", ", ", "d") for i in self.whole(part)]
        if self.whole("Ab 1c,\nD").tolist() != parts:
            raise ValueError("only vocabularies that ignore case and end tokens with words are supported")
        self.merger, self.last = word_merger(json.loads(vocabulary)["model"])

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words of lower-case letters alone need no rule but the merges, and are
        merged many at a time, seven times as fast as by the tokenizer.
        """
        plain = []
        for word in words:
            if word.isalpha() or is_plain(word.decode()):
                plain.append(word)
            else:
                self.words[word] = self.whole(word.decode()).tobytes()
        for at in range(0, len(plain), 1000):
            group = plain[at : at + 1000]
            ids = np.array(self.merger.encode_ordinary((WORD_END.join(group) + WORD_END).decode()), dtype="<u4")
            ends, raw = (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), ids.tobytes()
            self.words.update((w, raw[a:b]) for w, a, b in zip(group, [0, *ends], ends))

    def encode(self, bodies: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        lowered = pc.ascii_lower(bodies)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, PART_END, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        self.learn([w for w in distinct if w not in self.words])
        found = [self.words[w] for w in distinct]
        # Every word's ids lie in one array; a text gathers those of its words.
        known = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        codes = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        ids = known[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])]
        counts = pc.list_value_length(split).to_numpy()
        out = np.split(ids, ends[np.cumsum(counts)[:-1]]) if len(counts) else []
        for special in self.specials:
            for i in np.flatnonzero(pc.match_substring(lowered, special).to_numpy(zero_copy_only=False)):
                out[i] = self.whole(bodies[int(i)].as_py())
        return out


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python process, so that tasks reuse what it has seen."""
    return WordEncoder(vocabulary)


def cut_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: doc_id, piece (from 0), start (ids before
    it), length, and ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the content of a tokenizer file. A null text is empty; an
    empty text is one piece that holds the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file
    end = np.array([end_id], dtype="<u4")

    def work(batches):
        encoder = shared_encoder(shared.value)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at : at + length]
                    for name, value in zip(out, (doc_id, piece, at, len(part), part.tobytes())):
                        out[name].append(value)
            yield out

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.map_batches(docs.select("doc_id", F.coalesce("text", F.lit(""))), schema, work)


class Arrangement:
    """Blocks of equal pieces in sequences numbered from 0.

    Each block is (length, first, count, sequence, per_sequence, offset):
    ``count`` pieces from number ``first`` on lie in consecutive sequences from
    ``sequence`` on, ``per_sequence`` of them in each, side by side from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.sizes = sorted(self.left)
        self.placed = dict.fromkeys(self.left, 0)
        self.blocks: list[tuple[int, int, int, int, int, int]] = []
        self.n_sequences = 0
        self.reduce()
        self.n_settled = self.n_sequences
        self.best_fit()

    def place(self, size: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.blocks.append((size, self.placed[size], n, sequence, per_sequence, offset))
        self.placed[size] += n
        self.left[size] -= n
        if not self.left[size]:
            self.sizes.pop(bisect_left(self.sizes, size))

    def settle(self, group: list[int]) -> None:
        """Give as many sequences as possible the pieces of ``group``."""
        times = min(self.left[size] // group.count(size) for size in group)
        offset = 0
        for size in sorted(set(group), reverse=True):
            each = group.count(size)
            self.place(size, times * each, self.n_sequences, each, offset)
            offset += each * size
        self.n_sequences += times

    def others(self, used: list[int], lowest: int = 0, most: int = 3) -> list[int]:
        """The ``most`` smallest pieces above ``lowest``, without those of ``used``."""
        out: list[int] = []
        for size in self.sizes[bisect_right(self.sizes, lowest) :]:
            out += [size] * min(self.left[size] - used.count(size), most)
            if len(out) >= most:
                break
        return out[:most]

    def largest(self, room: int, used: list[int]) -> int:
        """The largest piece of at most ``room``, without those of ``used``; 0 if none."""
        at = bisect_right(self.sizes, room) - 1
        while at >= 0 and self.left[self.sizes[at]] <= used.count(self.sizes[at]):
            at -= 1
        return self.sizes[at] if at >= 0 else 0

    def best_pair(self, room: int, used: list[int]) -> int:
        """The greatest sum of two pieces that fit into ``room`` together."""
        best = 0
        for size in self.sizes[: bisect_right(self.sizes, room)]:
            if self.left[size] > used.count(size) and (other := self.largest(room - size, [*used, size])):
                best = max(best, size + other)
        return best

    def dominant(self, size: int) -> list[int] | None:
        """A set with a piece of ``size`` that dominates all other such sets.

        A set dominates another if the other's pieces can be dealt out so that
        each share fits in the place of one of its own pieces. Swapping them
        then never needs a further sequence.
        """
        room = self.capacity - size
        partner = self.largest(room, [size])
        if not partner:
            return [size]
        if partner == room:
            return [size, partner]
        smallest = self.others([size])
        if room < sum(smallest[:2]) or len(smallest) == 1:
            return [size, partner]
        if len(smallest) == 3 and room >= sum(smallest):
            return None
        # At most two more pieces fit.
        if partner >= self.best_pair(room, [size]):
            return [size, partner]
        second = self.largest(room - partner, [size, partner])
        # Of any two pieces that fit, one must be no larger than ``second``.
        above = self.others([size], second, 2)
        if second and (len(above) < 2 or sum(above) > room):
            return [size, partner, second]
        return None

    def reduce(self) -> None:
        settled = True
        while settled:
            settled = False
            for size in reversed(list(self.sizes)):
                while self.left[size] and (group := self.dominant(size)):
                    self.settle(group)
                    settled = True

    def best_fit(self) -> None:
        """Put each piece where the least room is left, longest pieces first."""
        rooms: list[int] = []  # sorted
        open_: dict[int, list[tuple[int, int]]] = {}  # sequences (first, count) by room

        def free(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in open_:
                    insort(rooms, room)
                open_.setdefault(room, []).append((first, count))

        for size in reversed(list(self.sizes)):
            while n := self.left[size]:
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    first, count = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                else:
                    room, first, count = self.capacity, self.n_sequences, -(-n // (self.capacity // size))
                    self.n_sequences += count
                each = room // size
                whole, rest = min(count, n // each), n % each if n < count * each else 0
                offset = self.capacity - room
                if whole:
                    self.place(size, whole * each, first, each, offset)
                    free(room - each * size, first, whole)
                if rest:
                    self.place(size, rest, first + whole, rest, offset)
                    free(room - rest * size, first + whole, 1)
                used = whole + bool(rest)
                free(room, first + used, count - used)


def numbered(pieces: DataFrame, key: list[str]) -> DataFrame:
    """``pieces`` with ``nth``: each one's number, from 0, among those of its length.

    Pieces of one length are dealt into buckets by a hash of ``key``, so that a
    length that many documents share is numbered by many tasks.
    """
    n = pieces.count()
    bucket = F.pmod(F.xxhash64(*key), F.lit(n // ROWS_PER_BUCKET + 1))
    rows = pieces.withColumn("bucket", bucket)
    by_length = Window.partitionBy("length").orderBy("bucket")
    counts = rows.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("length", "bucket", (F.sum("n").over(by_length) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*key))
    return (
        rows.withColumn("within", within).join(starts, ["length", "bucket"])
        .withColumn("nth", F.col("before") + F.col("within") - 1).drop("bucket", "within", "before")
    )


def pack(pieces: DataFrame, key: list[str], capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (a stored table) with ``sequence_id`` and ``offset``.

    Each piece needs a ``length`` from 1 to ``capacity``; ``key`` tells pieces
    apart. Repeated rows are packed like any others. Columns called nth,
    sequence_id and offset are replaced.
    """
    pieces = pieces.drop("nth", "sequence_id", "offset")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    blocks = np.array(sorted(Arrangement(counts, capacity).blocks), dtype=np.int64).reshape(-1, 6)
    # Every block ends one length or halves a sequence's room: a few dozen per length at most.
    shared = pieces.sparkSession.sparkContext.broadcast(blocks)
    rows = numbered(pieces, key)

    def work(batches):
        size, first, _, sequence, each, offset = shared.value.T
        starts = (size << NUMBER_BITS) + first
        for batch in batches:
            lengths, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            # The last block of the piece's length that starts no later than its number.
            low = np.searchsorted(starts, (lengths << NUMBER_BITS) + nth, "right") - 1
            turn = nth - first[low]
            columns = dict(zip(batch.schema.names, batch.columns))
            del columns["nth"]
            columns["sequence_id"] = pa.array(sequence[low] + turn // each[low])
            columns["offset"] = pa.array(offset[low] + turn % each[low] * lengths)
            yield pa.RecordBatch.from_pydict(columns)

    schema = rows.drop("nth").withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return rows.mapInArrow(work, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, the doc_ids in it and its ids, from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most one sequence's ids
    joined = F.aggregate("parts.ids", F.lit(b""), lambda whole, part: F.concat(whole, part))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = cut_pieces(texts.table(spark, data_dir, "documents"), vocabulary).withColumn("ids", F.crc32("ids"))
    stored = session.cut_lineage(pieces.withColumnRenamed("ids", "ids_crc32"), "token-pieces")
    return pack(stored, ["doc_id", "piece", "ids_crc32"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
