"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.session import stored

DIMS = 4096
UNKNOWN = "und"
#: A text of this many different n-grams reaches about 0.7 of the cosine that a long one does.
HALF_LENGTH = 300
#: ASCII letters stay, every other ASCII character becomes a space.
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased words of the whole text."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(ONLY_LETTERS) + b" "
    out = np.zeros(DIMS, dtype=np.int64)
    for at in range(0, len(raw) - 2, BLOCK):  # bounded memory for very long texts
        c = np.frombuffer(raw[at : at + BLOCK + 2], dtype=np.uint8).astype(np.uint32)
        keep = (c[1:-1] != 32) | ((c[:-2] != 32) & (c[2:] != 32))  # none inside runs of spaces
        code = ((c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:])[keep]
        out += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMS)
    return out


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    idf: np.ndarray  # one weight per n-gram slot
    centroids: np.ndarray  # unit rows
    languages: list[str]  # the language of each centroid
    floor: float = 0.0  # smallest closeness accepted

    def compare(self, counts: np.ndarray) -> np.ndarray:
        """The cosine of a text's n-gram counts with every centroid."""
        return self.centroids @ _unit(np.sqrt(counts) * self.idf)


def closeness(cosine: float, ngrams: float) -> float:
    """A cosine made comparable between short and long texts: short or repetitive ones hold few of a centroid's n-grams."""
    return cosine * (1 + HALF_LENGTH / max(ngrams, 1)) ** 0.5


def _between(foreign: np.ndarray, known: np.ndarray) -> float:
    """A floor above 95% of texts in unlearned languages, unless that rejects more than 0.2% of those in learned ones."""
    low = np.quantile(known, 0.002)
    return float(np.clip(np.quantile(foreign, 0.95), low / 2, low))


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts are spread out, so equal inputs give equal centroids."""
    c = [_unit(x.mean(axis=0))]
    while len(c) < min(k, len(x)):
        c.append(x[np.argmin((x @ np.array(c).T).max(axis=1))])
    c = np.array(c)
    for _ in range(rounds):
        near = (x @ c.T).argmax(axis=1)
        c = np.array([_unit(x[near == j].mean(axis=0)) if (near == j).any() else c[j] for j in range(len(c))])
    return c


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000, clusters: int = 4
) -> LanguageModel:
    """Learn from labelled texts.

    N-gram weights (inverse document frequencies) come from every row with a
    text.  Centroids come from a bounded sample of about ``sample_rows``
    labelled texts, the same number for each language, picked by a hash of
    the text.  Rows with a NULL language or a text without letters teach no
    centroid.

    The floor below which texts are rejected is learned by leaving languages
    out: each text of the sample is compared once with all centroids and once
    with those of the other languages alone, as if its own were unknown.  The
    floor rejects 95% of the latter, but never more than 0.2% of the sample as it is.
    """
    t, lang = F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    rows = docs.select(t, lang).where(F.col("text").isNotNull())

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMS + 1, dtype=np.int64)
        for part in parts:
            for text in part["text"].to_pylist():
                total[0] += 1
                total[1:] += ngram_counts(text) > 0
        yield pa.record_batch({"slot": np.arange(-1, DIMS, dtype=np.int32), "n": total})

    freq = rows.select("text").mapInArrow(frequencies, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(DIMS + 1)
    df[freq["slot"] + 1] = freq["n"]  # one row per slot, and the number of texts
    idf = np.log((1 + df[0]) / (1 + df[1:])) + 0.1

    labelled = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = docs.where(lang.isNotNull()).groupBy(lang).count()
    share = F.least(F.lit(1.0), F.lit(sample_rows) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("count"))
    picked = labelled.join(F.broadcast(counts.select("lang", share.alias("share"))), "lang").where(  # one row per language
        F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    ).select("lang", "text").distinct()  # a text that many rows repeat counts once

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = [np.sqrt(ngram_counts(text)).astype(np.float16).tobytes() for text in part["text"].to_pylist()]
            yield pa.record_batch({"lang": part["lang"], "pick": part["pick"], "x": pa.array(x, pa.binary())})

    weights = idf.astype(np.float32)

    def centroids_of(rows: pa.Table) -> pa.Table:
        own = rows.sort_by("pick")["x"]  # one language's share of the sample
        x = _unit(np.array([np.frombuffer(b.as_buffer(), dtype=np.float16) for b in own]).astype(np.float32) * weights)
        c = _cluster(x, clusters)
        return pa.table({
            "lang": rows["lang"][:1].to_pylist() * len(c),
            "part": np.arange(len(c), dtype=np.int32),
            "centroid": pa.array([row.astype(np.float32).tobytes() for row in c], pa.binary()),
        })

    sample = stored(picked.withColumn("pick", F.xxhash64("text")).mapInArrow(vectors, "lang string, pick long, x binary"))
    found = sample.groupBy("lang").applyInArrow(centroids_of, "lang string, part int, centroid binary").toArrow()
    found = found.sort_by([("lang", "ascending"), ("part", "ascending")])  # a few rows per language
    centroids = np.array([np.frombuffer(b, dtype=np.float32) for b in found["centroid"].to_pylist()], dtype=np.float32)
    model = LanguageModel(idf, centroids.reshape(-1, DIMS), found["lang"].to_pylist())
    if not model.languages:
        return model

    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array(model.languages)

    def distances(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            known, foreign = [], []
            for lang, x in zip(part["lang"].to_pylist(), part["x"].to_pylist(), strict=True):
                counts = np.frombuffer(x, dtype=np.float16).astype(np.float32) ** 2
                cos, n = shared.value.compare(counts), np.count_nonzero(counts)
                known.append(closeness(cos.max(), n))
                foreign.append(closeness(cos[names != lang].max(initial=0.0), n))
            yield pa.record_batch({"known": pa.array(known, pa.float64()), "foreign": pa.array(foreign, pa.float64())})

    seen = sample.mapInArrow(distances, "known double, foreign double").toPandas()  # two numbers per text of the bounded sample
    model.floor = _between(seen["foreign"].to_numpy(), seen["known"].to_numpy())
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """The language of every whole text: that of the centroid nearest by cosine.

    Returns ``doc_id, lang_pred, score, rejected``, one row per input row,
    followed by the columns named in ``carry``.
    ``score`` is the cosine.  ``rejected`` marks texts too far from every
    centroid to be any of the learned languages; they still carry the nearest
    one.  NULL texts and texts without a letter get ``und``, score 0, and are
    rejected, as is everything when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids per language

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in parts:
            names, scores, far = [], [], []
            for text in part["text"].to_pylist():
                if text is None or not m.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN), scores.append(0.0), far.append(True)
                    continue
                counts = ngram_counts(text)
                cos = m.compare(counts)
                best = int(cos.argmax())
                names.append(m.languages[best])
                scores.append(float(min(1.0, max(0.0, cos[best]))))
                far.append(bool(closeness(cos[best], np.count_nonzero(counts)) < m.floor))
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "lang_pred": pa.array(names, pa.string()),
                "score": pa.array(scores, pa.float64()),
                "rejected": pa.array(far, pa.bool_()),
                **{c: part[name] for c, name in carried.items()},
            })

    carried = {c: f"carried_{i}" for i, c in enumerate(carry)}
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[F.col(c).alias(n) for c, n in carried.items()])
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType)])
    schema = schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    for c, n in carried.items():
        schema = schema.add(c, rows.schema[n].dataType)
    return rows.mapInArrow(predict, schema)
