"""Language identification by the nearest centroid.

A text is the normalised TF-IDF vector of its byte trigrams, hashed to a fixed
number of columns. Every language has several centroids, found by clustering
its training vectors, since one average would blur its registers. The centroid
with the highest cosine names the language. A text further from it than nearly
all training texts of that language is marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import texts

COLUMNS = 4096
UNKNOWN = "und"
LETTER = re.compile(rb"[A-Za-z]")
#: ASCII letters in lower case; digits, marks and symbols, which no language
#: owns, become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Centroids:
    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    furthest: np.ndarray


def trigrams(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of the whole text's letters."""
    letters = b" ".join(text.translate(LETTERS).split())
    b = np.frombuffer(b" " + letters + b" ", dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(COLUMNS, dtype=np.int64)
    h = b[:-2] * np.uint32(2654435761) + b[1:-1] * np.uint32(2246822519) + b[2:] * np.uint32(3266489917)
    return np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(20), minlength=COLUMNS)


def has_letter(text: bytes) -> bool:
    return bool(LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts, dtype=np.float32) * idf
    return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``vectors`` by cosine, started far from one another."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.max(vectors @ np.stack(centres).T, axis=1).argmin()])
    centres = np.stack(centres)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def learn(rows: DataFrame, per_language: int = 400, centroids: int = 4, far: float = 0.995) -> Centroids:
    """Fit on rows (text, lang) with a language and a letter.

    About ``per_language`` distinct texts of each language take part, picked by
    their hash; all if there are fewer. They are what the driver holds.
    """
    rows = rows.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    distinct = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    shares = {r.lang: min(1.0, per_language / r.n) for r in distinct.collect()}
    if not shares:
        return Centroids(np.ones(COLUMNS, np.float32), np.zeros((0, COLUMNS), np.float32), [], np.zeros(0))
    limit = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    draw = F.shiftrightunsigned("hash", 1) / float(2**63)
    drawn = rows.where(draw <= limit).select("lang", "text").distinct()

    def work(batches):
        for batch in batches:
            bodies = [(lang, t) for lang, t in zip(*(c.to_pylist() for c in batch.columns)) if has_letter(t)]
            yield {
                "lang": [lang for lang, _ in bodies],
                "counts": [np.minimum(trigrams(t), 65535).astype(np.uint16).tobytes() for _, t in bodies],
            }

    sample = texts.map_batches(
        drawn.select("lang", texts.as_bytes("text").alias("text")), "lang string, counts binary", work
    ).toPandas().sort_values(["lang", "counts"], ignore_index=True)
    counts = np.frombuffer(b"".join(sample["counts"]), dtype=np.uint16).reshape(-1, COLUMNS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors, languages, furthest = [], [], []
    for language in sorted(set(sample["lang"])):
        own = unit(counts[(sample["lang"] == language).to_numpy()], idf)
        centres = clustered(own, centroids)
        vectors.append(centres)
        languages += [language] * len(centres)
        furthest += [np.quantile(1 - (own @ centres.T).max(axis=1), far)] * len(centres)
    return Centroids(idf, np.concatenate(vectors or [np.zeros((0, COLUMNS))]).astype(np.float32), languages, np.array(furthest))


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score (cosine with the nearest centroid) and rejected.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few fixed-size vectors per language

    def work(batches):
        model = shared.value
        for batch in batches:
            bodies = batch.column(1).to_pylist()
            names, scores, far = [UNKNOWN] * len(bodies), [0.0] * len(bodies), [True] * len(bodies)
            known = [i for i, t in enumerate(bodies) if t and len(model.languages) and has_letter(t)]
            for at in range(0, len(known), 256):
                part = known[at : at + 256]
                near = unit(np.stack([trigrams(bodies[i]) for i in part]), model.idf) @ model.vectors.T
                for i, best, score in zip(part, near.argmax(axis=1), near.max(axis=1)):
                    names[i], scores[i] = model.languages[best], float(min(max(score, 0.0), 1.0))
                    far[i] = bool(1 - score > model.furthest[best])
            yield {"doc_id": batch.column(0), "lang_pred": names, "score": scores, "rejected": far}

    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return texts.map_batches(docs.select("doc_id", texts.as_bytes("text").alias("text")), schema, work)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from all but one fold.

    Returns doc_id, held_out (the fold kept from learning), lang_pred, score
    and rejected.
    """
    docs = texts.table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = texts.remainder("doc_id", 4) == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
