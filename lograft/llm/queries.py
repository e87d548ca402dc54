"""The operators applied to whole tables of a folder.

Each query takes a session and the folder of the Parquet tables ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm import language, mixing, neighbours, packing, passages, personal, quality, reputation, resampling, sharding, text_dedup, tokens, vector_dedup
from lograft.sources.tables import read_table

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def held_out(doc_id=None):
    """One id in three, by checksum: these documents teach nothing and test the model."""
    return F.coalesce(F.crc32((F.col("doc_id") if doc_id is None else doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one: ``query_id, rank, vec_id, score``."""
    table = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rules and by how often its host's labelled pages were toxic.

    A page's label is that of the document its url ends with the number of.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    numbered = pages.select(
        reputation.url_host(F.col("url")).alias("host"),
        F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[/.?#]|$)', 1) as bigint)").alias("doc_id"),
    )
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("bad"))
    return reputation.filter_urls(pages, numbered.join(labels, "doc_id").select("host", "bad"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors within each label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    return packing.pack_examples(read_table(spark, folder, "documents"), tokens.default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal and nearly equal documents."""
    return text_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier ones."""
    found = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document in a mixture of good and plain text without toxic text."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    found = mixing.mix_documents(docs, labels.select("doc_id", domain.alias("domain")), {"good": 0.9, "plain": 0.1, "toxic": 0.0})
    return found.select("doc_id", "tokens", *[F.col("posterior")[i].alias(f"p_{n}") for i, n in enumerate(("good", "plain", "toxic"))], "rate", "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document, as counts and places."""
    found = personal.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(listed("plain_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words look like the benchmark's."""
    found = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    return quality.judge_documents(read_table(spark, folder, "documents"))
