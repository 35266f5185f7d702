"""Distances of the quality rules and hits of the url vocabulary, each against
a plain version in Python, and what they say about texts made up for the test."""

from __future__ import annotations

import math
import random
import re

from gridcast.llm import text_rules

# Prose made up for the test, in languages without a reference.
PROSE = {
    "pl": """Rano padał deszcz, więc wyszliśmy z domu dopiero po śniadaniu. Droga do miasta była pusta i cicha, a nad rzeką
        wisiała jeszcze mgła. Mój brat niósł koszyk z jabłkami, które chciał sprzedać na targu. Ja miałem ze sobą tylko książkę i
        trochę chleba. Po godzinie doszliśmy do mostu, gdzie czekał na nas stary rybak. Powiedział, że woda jest w tym roku bardzo
        wysoka i że nie radzi nam iść dalej. Usiedliśmy więc pod drzewem i słuchaliśmy jego opowieści o dawnych czasach, aż wyszło
        słońce i można było ruszyć w drogę.""",
    "it": """La mattina pioveva, così siamo usciti di casa solo dopo colazione. La strada per la città era vuota e silenziosa, e sul
        fiume c'era ancora la nebbia. Mio fratello portava un cesto di mele che voleva vendere al mercato. Io avevo con me soltanto
        un libro e un po' di pane. Dopo un'ora siamo arrivati al ponte, dove ci aspettava un vecchio pescatore. Ha detto che l'acqua
        quest'anno è molto alta e che non ci consiglia di andare avanti. Così ci siamo seduti sotto un albero ad ascoltare le sue
        storie.""",
    "nl": """In de ochtend regende het, dus gingen we pas na het ontbijt van huis. De weg naar de stad was leeg en stil, en boven de
        rivier hing nog mist. Mijn broer droeg een mand met appels die hij op de markt wilde verkopen. Ik had alleen een boek en wat
        brood bij me. Na een uur kwamen we bij de brug, waar een oude visser op ons wachtte. Hij zei dat het water dit jaar erg hoog
        staat en dat hij ons niet aanraadt om verder te gaan. Dus gingen we onder een boom zitten en luisterden naar zijn verhalen.""",
}
KEYWORDS = """camera lenses tripod battery charger laptop keyboard monitor printer scanner headphones speaker microphone cables adapter
    storage memory graphics processor cooling motherboard router network switch antenna satellite television remote console controller
    gaming chairs furniture kitchen blender toaster microwave freezer washing machine vacuum cleaner garden mower chainsaw drill hammer
    screws paint brushes ladder bathroom shower curtain mirror towels bedroom mattress pillow blanket wardrobe jackets trousers sweater
    trainers sandals luggage backpack wallet watches jewellery bracelet necklace perfume shampoo toothpaste""".replace("\n", " ")


def plain_distance(p, q):
    m = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(max(0.0, sum(a * math.log2(a / c) for x in (p, q) for a, c in zip(x, m) if a) / 2))


def plain_distances(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = max(len(words), 1)
    by_word = []
    for shares in text_rules.COMMON.values():
        own = [sum(w.lower() == c for w in words) / n for c in shares]
        known = [s / 1000 for s in shares.values()]
        by_word.append(plain_distance([*own, 1 - sum(own)], [*known, 1 - sum(known)]))
    short, long = sum(len(w) <= 3 for w in words) / n, sum(len(w) > 7 for w in words) / n
    return min(by_word), plain_distance([short, 1 - short - long, long], text_rules.LENGTH_SHARES)


def test_prose_of_any_language_stays_and_keywords_go(spark):
    texts = [*PROSE.values(), KEYWORDS, KEYWORDS, "the of and", "", "a " * 10_000 + "bcdefghij"]
    rows = {r.doc_id: r for r in text_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [rows[i].kept for i in range(5)] == [True, True, True, False, False] and not rows[3].base_failed
    assert all(rows[i].n_words >= text_rules.MIN_WORDS_FOR_WORD_SHARES for i in range(5))
    for i, text in enumerate(texts):
        assert all(abs(a - b) < 2e-6 for a, b in zip((rows[i].word_distance, rows[i].length_distance), plain_distances(text)))


def test_common_words_of_further_languages(spark):
    docs = spark.createDataFrame([("xx", "b a b"), ("xx", "b a b"), ("xx", "A c"), ("yy", "d"), (None, "e"), ("yy", None)], "lang string, text string")
    assert text_rules.common_words(docs, top=2) == {"xx": {"a": 400.0, "b": 400.0}, "yy": {"d": 1000.0}}
    learnt = text_rules.common_words(spark.createDataFrame([("pl", PROSE["pl"])], "lang string, text string"))
    row = spark.createDataFrame([(1, PROSE["pl"])], "doc_id bigint, text string")
    near, far = (text_rules.judge(row, words).first().word_distance for words in (learnt, text_rules.COMMON))
    assert near < 0.01 < far
