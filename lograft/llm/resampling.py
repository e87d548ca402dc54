"""Importance resampling: draw the documents of a corpus whose word runs look like a target's."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lograft.llm.words import in_batches
from lograft.session import stored

#: What lies between words: every ASCII character but digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, bucket`` of every word and every pair of neighbouring words, and the words of each text.

    Words become indices into a dictionary, and a pair is two indices side by
    side, so a checksum is computed once for each different word and pair.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pa.array(texts, pa.string())), BETWEEN)
    words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    text, index = text.filter(real).to_numpy().astype(np.int64), coded.indices.to_numpy().astype(np.int64)
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    single = np.fromiter(map(crc32, known), dtype=np.int64, count=len(known))
    together = text[1:] == text[:-1]
    pairs = pa.array((index[:-1] * len(known) + index[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy().astype(np.int64), max(len(known), 1))
    begun = [crc32(b" ", int(c)) for c in single]
    double = np.fromiter((crc32(known[b], begun[a]) for a, b in zip(first.tolist(), second.tolist(), strict=True)), dtype=np.int64, count=len(first))
    bucket = np.concatenate([single[index], double[pairs.indices.to_numpy()]]) % buckets
    return np.concatenate([text, text[1:][together]]), bucket, np.bincount(text, minlength=len(texts))


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; the driver receives one number a bucket."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in parts:
            batch = part["text"].to_pylist()
            for some in in_batches(batch):
                total += np.bincount(feature_buckets(batch[some], buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    ratios = [float(t + 1) * all_corpus / (float(s + 1) * all_target) for s, t in zip(corpus, target, strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """Rank the ``drawn`` eligible rows with the highest scores; the others get NULL.

    Scores are whole numbers, so the rows above a score are summed from a count
    per score, and only rows of one score are ever sorted together.
    """
    band = F.floor(F.col("score") / 1000)
    counts = scored.where("eligible").groupBy(band.alias("band"), "score").agg(F.count(F.lit(1)).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("band").agg(F.sum("n").alias("n"))  # a few dozen rows
    higher = bands.select("band", F.coalesce(F.sum("n").over(before.orderBy(F.desc("band"))), F.lit(0)).alias("higher"))
    within = F.coalesce(F.sum("n").over(before.partitionBy("band").orderBy(F.desc("score"))), F.lit(0))
    above = counts.select("band", "score", within.alias("within")).join(higher, "band").select("score", (F.col("higher") + F.col("within")).alias("above"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    rank = F.when(F.col("eligible"), place)
    return scored.join(above, "score", "left").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more their words and word pairs are those of ``target``.

    Every word and pair of neighbouring words falls into one of ``buckets`` by
    its checksum.  A document's weight is the mean gain of its features, the
    log ratio of their buckets' shares in ``target`` and in all documents.
    Random noise that depends on ``seed`` and the document's id turns the
    highest scores into a weighted draw without replacement.

    Returns ``doc_id, n_words, n_features, weight, score, rank``, one row per
    input row; ``rank`` counts the drawn documents from the highest score, with
    ties to the smaller id, and is NULL for the rest.  Texts with fewer than
    ``least_words`` words are scored but never drawn.  NULL and empty texts have
    no features and weight 0, and an empty target makes all buckets equally
    likely there.  Repeated rows are scored alike and drawn one by one.  An
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(
        _bucket_counts(texts.select("text"), buckets),
        _bucket_counts(target.select(F.col(target_col).cast("string").alias("text")), buckets),
    )

    def weigh(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            batch = part["text"].to_pylist()
            for some in in_batches(batch):
                size = some.stop - some.start
                text, bucket, words = feature_buckets(batch[some], buckets)
                n = np.bincount(text, minlength=size)
                gain = np.bincount(text, weights=gains.take(bucket), minlength=size).astype(np.int64)
                yield pa.record_batch({
                    "doc_id": part["doc_id"].slice(some.start, size), "n_words": words, "n_features": n, "weight": gain // np.maximum(n, 1),
                })

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible")))
    drawn = percent * scored.where("eligible").count() // 100
    return _ranked(scored, drawn).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
