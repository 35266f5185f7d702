"""The text operators against brute-force versions, on small rows made up here.

The rows include null ids, sources and texts, empty and white-space texts, one
long text, ties, repeated rows and columns whose names the operators also use.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import (
    exact_copies, language, mixture, near_copies, notices, pieces, pitman_yor, quality_model, text_rules, texts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, digest string, score double"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sa") for b in ("da", "fe", "go", "ri", "tu", "va")]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up() -> list[tuple]:
    random.seed(3)
    rows = []
    for i in range(60):
        words = random.choices(WORDS, k=random.choice((4, 30, 90)))
        rows.append((i, " ".join(words), "en"))
        if i % 5 == 0:  # near copies, each edited by itself
            for k in range(4):
                copy = list(words)
                copy[random.randrange(len(copy))] = f"new{k}"
                rows.append((100 + 10 * i + k, " ".join(copy), "en"))
        if i % 7 == 0:
            rows.append((1000 + i, "  ".join(words), "de"))
    rows += [(2000, None, "en"), (2001, "", None), (2002, " \n\t", "en"), (2003, "A", "en"), (2004, "a", "en"), (2005, "a b C", "fr")]
    rows += [(2006, "ba da " * 9000, "en"), (2007, "Été 日本 \U0001f600\n\nÉté 日本 \U0001f600", None), (None, "ke fe lo go", "en"), rows[9]]
    return [(i, t, lang, [None, "b", "a", "Z"][n % 4], len(t or ""), 1, "x", 0.5) for n, (i, t, lang) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    texts.prepare(spark)
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def same_multiset(found, expected):
    assert Counter(found) == Counter(expected)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies(docs, digest):
    """With text lengths as digests nearly all hits are false."""
    groups = {}
    for i, text, *_ in made_up():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = [(i, min((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    rows = exact_copies.find_copies(docs, digest).collect()
    same_multiset([(r.doc_id, r.keep_id, r.group_size) for r in rows], expected)


def test_drop_exact_copies_keeps_columns(docs, nothing):
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in made_up()})
    assert exact_copies.drop_copies(nothing).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_copies(docs, width, percent):
    rows = made_up()
    sets = {}
    for i, text, *_ in rows:
        words = split(lowered(text))
        if i is not None:
            sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = near_copies.find_near_copies(docs, width, percent).where("doc_id is not null").collect()
    assert links and {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), label[i]) for i, s in sets.items()}


def test_near_copies_of_nothing(nothing):
    assert near_copies.drop_near_copies(nothing).count() == 0


def test_mixture_meets_targets(docs, nothing):
    rows = mixture.with_taken(docs, (5, 2, 1)).select("doc_id", "source", "text", "_mix.*").collect()
    assert len(rows) == len(made_up())
    assert all(r["size"] == len(split(r.text)) and 0 <= r.taken <= 3 * r["size"] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, capped = {}, {}
    while True:  # share what the capped sources leave, until no share is above
        left = sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in order if s not in capped]
        targets = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: 3 * sizes[s] for s in open_ if targets[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    targets |= capped
    for s in order:
        assert sum(r.taken for r in rows if r.source == s) == round(targets[s])
        assert all(math.isclose(r.target, targets[s]) for r in rows if r.source == s)
    mixed = mixture.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert sum(len(split(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixture.mix(nothing, (5, 2, 1)).count() == 0


def test_pieces_equal_the_library(docs, nothing):
    import sentencepiece

    path = pieces.default_vocabulary()
    vocabulary = pieces.load(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(5)
    extra = ["".join(random.choices("aeinrst  \n日.,é\U0001f600", k=50)) for _ in range(300)] + ["   ", "a" * 40, "x     y "]
    encoder = pieces.Encoder(vocabulary)
    for text in extra:
        assert encoder.encode(text).tolist() == library.encode(text) and encoder.decode(encoder.encode(text)) == text
    rows = pieces.encode(docs, vocabulary).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert all(r.round_trip and r.piece_ids == library.encode(r.text or "") for r in rows)
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_encoder_keeps_words_that_return(monkeypatch):
    monkeypatch.setattr(pieces, "WORDS_KEPT", 3)
    encoder = pieces.Encoder(pieces.load(pieces.default_vocabulary()))
    split, asked = encoder.split, []
    encoder.split = lambda text: asked.append(text) or split(text)
    for i in range(20):
        encoder.encode(f"the new{i}")
        encoder.encode("so the")
    assert asked.count(pieces.SPACE_MARK + "the") == 1


def test_pieces_with_the_best_sum():
    scores = {"a": (1, -2.0), "b": (2, -2.0), "ab": (3, -3.0), "aba": (4, -3.5), "ba": (5, -1.5)}
    unigram = pieces.Vocabulary(scores, [b""] * 6, (), 0, False, False)
    encoder = pieces.Encoder(unigram)
    value = lambda path: sum(scores[p][1] if p in scores else encoder.unknown_score for p in path)

    def paths(text):
        if not text:
            yield []
        for n in range(1, len(text) + 1):
            if text[:n] in scores or n == 1:
                yield from ([text[:n], *rest] for rest in paths(text[n:]))

    for text in ("a", "abab", "babab", "axb", "xx", "aabba"):
        assert value(encoder.split(text)) == max(map(value, paths(text)))
    assert dataclasses.replace(unigram, merges=True).merges


def test_text_rules(docs, nothing):
    def expected(text):
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
                len(words) < 50 or 100 * len(covered) > 50 * len(words))

    rows = text_rules.judge(docs).collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    same_multiset(found, [expected(r[1]) for r in made_up()])
    assert not any(r.kept and r.base_failed for r in rows) and text_rules.judge(nothing).count() == 0


def test_text_rules_know_prose_from_noise(spark):
    """Made-up prose with English function words, and the same in capitals."""
    random.seed(1)
    prose = " ".join(random.choice([*WORDS, "the", "of", "and", "to", "in", "is"] + ["the"] * 6) for _ in range(300)) + "."
    rows = spark.createDataFrame([(1, prose), (2, prose.upper().replace(" ", "!! "))], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in text_rules.judge(rows).collect()} == {1: True, 2: False}


def test_text_rules_reject_keyword_lists(spark):
    """A made-up list of keywords: ordinary characters, no function words."""
    random.seed(2)
    keywords = ", ".join(" ".join(random.choices(WORDS, k=6)).capitalize() for _ in range(40)) + "."
    row = text_rules.judge(spark.createDataFrame([(1, keywords)], "doc_id bigint, text string")).first()
    assert row.class_distance < text_rules.SUSPECT_CLASS_DISTANCE and not row.base_failed and not row.kept


def test_notices(spark, nothing):
    cases = [
        (1, "Foo. Licensed under the Apache License, Version 2.0!", 1, 4, 4, "apache", "apache,apache-2.0"),
        (2, "x Licenced undr the Apache-Lisense version 2.0", 0, None, None, "", "apache-2.0"),
        (3, "CC BY, cc-by; mit license", 3, 0, 4, "cc-by,mit", "cc-by,mit"),
        (4, None, 0, None, None, "", ""), (5, "accc by the apache", 0, None, None, "", ""),
    ]
    docs = spark.createDataFrame([c[:2] for c in cases], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in notices.scan(docs).collect()}
    for i, _, *expected in cases:
        r = rows[i]
        assert [r.n_base, r.first_word, r.last_word, r.base_labels, r.labels] == expected
    assert rows[2].notices[0].edits >= 3 and (rows[2].notices[0].first_word, rows[2].notices[0].last_word) == (1, 8)
    assert 0 < rows[2].score < 1 and notices.scan(nothing).count() == 0


def test_notices_before_a_more_exact_one():
    """A made-up dual licence whose first half is misspelt."""
    text = b"Licenced under the GNU General Public Licence version 3 or licensed under the GNU General Public License version 2"
    found = notices.NoticeFinder(notices.NOTICES).find(notices.folded(text)[1])
    assert [(m.label, m.first_word, m.last_word, m.edits) for m in found] == [("gpl-3.0", 0, 8, 2), ("gpl-2.0", 10, 18, 0)]


def test_language_on_held_out_texts(spark, data_root, nothing):
    rows = language.document_languages(spark, f"{data_root}/sf0.01")
    truth = texts.table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    right = rows.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    untaught = language.learn(nothing)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "abc")], "doc_id bigint, text string")
    assert {r.lang_pred for r in language.identify(odd, untaught).collect()} == {"und"}


def test_language_learns_from_copies_of_one_text(spark):
    """Made-up languages of one text each, in more copies than rows are drawn."""
    names = ["aa", "bb", "cc", "dd", "ee"]
    rows = spark.createDataFrame([(f"{name} words of {name}", name) for name in names for _ in range(60)], "text string, lang string")
    model = language.learn(rows, per_language=10)
    assert model.languages == names


def test_quality_on_held_out_texts(spark, data_root, docs, nothing):
    rows = quality_model.quality_scores(spark, f"{data_root}/sf0.01")
    labels = texts.table(spark, f"{data_root}/sf0.01", "labels")
    right = rows.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95
    untaught = quality_model.learn(nothing, labels)
    assert {r[0] for r in docs.select(quality_model.score_column(untaught, "text")).collect()} == {0.5}


def test_language_model(docs, nothing):
    marked = docs.withColumn("held_out", texts.remainder("doc_id", 7) == 2)
    rows = marked.select("doc_id", "text", "held_out").collect()
    tokens = lambda text: [*split(lowered(text)), ""]
    counts = Counter(t for r in rows if not r.held_out for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    found = pitman_yor.score(marked).collect()
    key = lambda r, *values: (r.doc_id, r.held_out, *values)
    same_multiset(
        [key(r, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found],
        [key(r, len(t := tokens(r.text)), sum(x in counts for x in t), round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in t), 6)) for r in rows],
    )
    assert {r.train_tokens for r in found} == {n} and all(r.score < 0 for r in found)
    assert pitman_yor.score(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_tells_all_contexts_apart(spark):
    """Made-up texts in which each of 12,000 words has one word that follows it."""
    rows = [(i, " ".join([f"a{i}", f"b{i}", f"c{i}"] * 10), False) for i in range(4000)]
    found = pitman_yor.score(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"))
    assert found.agg(F.sum("score") / F.sum("n_tokens")).first()[0] > -0.5


def exact_mean(customers: int, weight: float, discount: float) -> float:
    """Mean number of tables, from the recursion of the number of seatings."""
    import numpy as np

    ways, scale = np.zeros(customers + 2), np.arange(customers + 2)
    ways[0] = 1.0
    for n in range(customers):
        ways = np.maximum(n - discount * scale, 0) * ways + weight * np.concatenate([[0.0], ways[:-1]])
        ways /= ways.sum()
    return float(ways @ scale)


@pytest.mark.parametrize("discount", [0.5, 0.7])
@pytest.mark.parametrize("customers", [2, 40, 400, 4000, 12_000])
@pytest.mark.parametrize("weight", [0.37, 1.0, 10.0, 200.0])
def test_table_counts_follow_their_distribution(discount, customers, weight):
    import numpy as np

    drawn = pitman_yor.Seating(discount, 1).draw(np.full(20_000, float(customers)), np.full(20_000, weight))
    assert abs(drawn.mean() / exact_mean(customers, weight, discount) - 1) < 0.03


@pytest.mark.parametrize("text,labels", [
    ("Licensed under CC BY-ND 4.0.", "cc-by"), ("Licensed under CC BY 3.0.", "cc-by"),
    ("Licensed under the Apache License, Version 1.1", "apache"),
    ("Licensed under the GNU General Public License version 1", "gpl"),
    ("Licenced undr CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"), ("licensd under the Apache Licence, Version 2.0 (the", "apache-2.0"),
])
def test_notices_of_related_licences(text, labels):
    """Made-up notices whose version or terms differ by a character or two."""
    _, body = notices.folded(text.encode())
    found = {m.label for m in notices.NoticeFinder(notices.NOTICES).find(body)}
    found |= {label for phrase, label in notices.PHRASES.items() if notices.phrase_starts(body, phrase.encode())}
    assert ",".join(sorted(found)) == labels


def test_pipeline(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert out.where("round_trip").count() == out.count() > 0
