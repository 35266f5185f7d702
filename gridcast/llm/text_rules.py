"""Quality rules for texts, as DataFrame expressions only.

A text's histograms of character classes and of common words are compared with
those of each reference language by Jensen-Shannon distance. A text far from all of
them can be prose in yet another language: it fails only if its word lengths are
unlike prose too, as in lists of keywords, which lack the short words that
sentences need. A text below a minimum length never fails for its words alone,
since a few words make no histogram; its many more characters do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import texts

#: Character classes, each a pattern for one character, with its share in
#: ordinary prose. White space and all other characters are the last two.
CLASSES = {r"\p{Lu}": 0.025, r"\p{N}": 0.003, r"[.,;:?'\"()-]": 0.022, "!": 0.0005, r"[#*$%&|<>]": 0.0005}
SPACE_SHARE = 0.16
#: The most frequent words of a language, with their shares of all words in per mille.
COMMON = {
    "en": {"the": 60, "of": 35, "and": 28, "to": 26, "in": 21, "a": 21, "is": 12, "that": 11, "for": 9, "it": 9, "was": 8, "on": 7, "with": 7, "be": 6, "as": 6},
    "de": {"der": 35, "die": 33, "und": 28, "in": 19, "den": 12, "von": 11, "zu": 11, "das": 10, "mit": 9, "sich": 8, "des": 8, "auf": 8, "ist": 8, "im": 7, "für": 7},
    "fr": {"de": 48, "la": 28, "le": 24, "et": 20, "les": 18, "des": 15, "en": 13, "un": 12, "du": 12, "une": 10, "que": 9, "est": 9, "qui": 7, "dans": 7, "pour": 7},
    "es": {"de": 60, "la": 38, "que": 28, "el": 27, "en": 25, "y": 24, "los": 16, "se": 12, "del": 12, "las": 11, "un": 10, "por": 9, "con": 9, "una": 8, "no": 8},
}
#: Words of up to 3, of 4 to 7 and of more characters, with their shares in prose.
SHORT, MIDDLE = 3, 7
LENGTH_SHARES = (0.42, 0.40, 0.18)
MIN_WORDS_FOR_WORD_SHARES = 75
#: A text fails beyond either distance of the first pair, or beyond both of the second.
#: Nearly all prose stays below a word distance of 0.32; without any common word it is 0.34.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.32
SUSPECT_CLASS_DISTANCE, SUSPECT_WORD_DISTANCE = 0.17, 0.27
#: Lists of nouns lie near 0.4, prose of languages with long words up to 0.3.
MAX_LENGTH_DISTANCE = 0.33


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def distance(shares: Sequence[Column], reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms."""
    total = F.lit(0.0)
    for p, q in zip(shares, reference):
        middle = (p + q) / 2
        total += F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        if q > 0:
            total += q * F.log2(F.lit(q) / middle)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are sorted with their position; equal neighbours are repeats. The
    covered words are then counted from one repeat's start to the next.
    """
    window = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        repeats = F.filter(
            F.transform(ordered, lambda x, k: F.when(
                (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull(),
        )
        return let(F.sort_array(repeats), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    # Most texts repeat no window: sorting is for the others.
    return let(window, lambda all_: F.when(
        F.size(F.array_distinct(F.transform(all_, lambda x: x["h"]))) == F.size(all_), F.lit(0)
    ).otherwise(let(F.sort_array(all_), covered)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(texts.WORD))
    return let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_)))


def common_words(docs: DataFrame, top: int = 15) -> dict[str, dict[str, float]]:
    """The ``top`` words of each ``lang`` in ``docs``, in per mille of its words.

    For reference texts of further languages; pass the result to ``judge``.
    Equal texts count once, ties go to the smaller word, and rows without a
    language are left out. The result has ``top`` words per language.
    """
    each = docs.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang", F.xxhash64("text")).agg(F.first("text").alias("text"))
    word = F.explode(F.split(F.lower("text"), f"{texts.SPACE}+")).alias("word")
    counts = each.select("lang", word).where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    best = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= top).join(totals, "lang")
    found: dict[str, dict[str, float]] = {}
    for r in best.orderBy("lang", "place").collect():
        found.setdefault(r.lang, {})[r.word] = 1000 * r.n / r.total
    return found


def word_distances(codes: Column, n_words: Column, code_of: dict[str, str], languages: dict[str, dict[str, float]]) -> Column:
    """The distance of a text's word histogram from the nearest language's.

    ``codes`` has one character for each common word in the text. Each
    language's histogram has a bin per common word and one for all others.
    """
    def shares(words: list[str]) -> list[Column]:
        found = [(F.length(codes) - F.length(F.replace(codes, F.lit(code_of[w]), F.lit("")))) / n_words for w in words]
        return [*found, 1 - sum(found, F.lit(0.0))]

    far = []
    for common in languages.values():
        reference = [n / 1000 for n in common.values()]
        far.append(distance(shares(list(common)), [*reference, 1 - sum(reference)]))
    return F.least(*far, F.lit(1.0))


def judge(docs: DataFrame, languages: dict[str, dict[str, float]] = COMMON) -> DataFrame:
    """doc_id with the counts, distances and verdicts for each whole text.

    Null and empty texts have no words and fail. Each row is judged by itself,
    so repeated rows get the same verdict. ``languages`` has the common words of
    each reference language, in per mille.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{texts.SPACE}+"), lambda w: w != "")
    common = sorted({w for shares in languages.values() for w in shares})
    code_of = {w: chr(0x21 + i) for i, w in enumerate(common)}
    table = F.create_map(*[F.lit(x) for pair in code_of.items() for x in pair])
    counted = docs.select(
        "doc_id", F.length(text).alias("n_chars"), repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        let(words, lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.length(x) <= SHORT)).alias("n_short"),
            F.size(F.filter(w, lambda x: F.length(x) > MIDDLE)).alias("n_long"),
            F.array_join(F.transform(F.filter(F.transform(w, F.lower), lambda x: x.isin(common)), lambda x: table[x]), "").alias("codes"),
        )).alias("w"),
        F.array(*[F.regexp_count(text, F.lit(c)) for c in CLASSES]).alias("classes"),
    )
    n_chars, n_words = F.greatest("n_chars", F.lit(1)), F.greatest("w.n_words", F.lit(1))
    named = [F.col("classes")[i] / n_chars for i in range(len(CLASSES))] + [1 - F.col("w.word_chars") / n_chars]
    reference = [*CLASSES.values(), SPACE_SHARE]
    short, long = F.col("w.n_short") / n_words, F.col("w.n_long") / n_words
    measured = counted.select(
        "doc_id", "w.n_words", "w.word_chars", F.col("classes")[len(CLASSES) - 1].cast("bigint").alias("n_symbols"),
        "n_dup_lines", "w.n_repeat_words",
        F.round(distance([*named, F.greatest(1 - sum(named, F.lit(0.0)), F.lit(0.0))], [*reference, 1 - sum(reference)]), 6).alias("class_distance"),
        F.round(word_distances(F.col("w.codes"), n_words, code_of, languages), 6).alias("word_distance"),
        F.round(distance([short, 1 - short - long, long], LENGTH_SHARES), 6).alias("length_distance"),
    )
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    long_enough = F.col("n_words") >= MIN_WORDS_FOR_WORD_SHARES
    no_language = long_enough & (F.col("word_distance") > MAX_WORD_DISTANCE) & (F.col("length_distance") > MAX_LENGTH_DISTANCE)
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | no_language | (
        (F.col("class_distance") > SUSPECT_CLASS_DISTANCE) & (F.col("word_distance") > SUSPECT_WORD_DISTANCE)
    )
    return measured.withColumn("base_failed", base).withColumn("kept", ~base & ~far)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts for every document."""
    return judge(texts.table(spark, data_dir, "documents"))
