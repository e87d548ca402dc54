"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies the stages to the table ``documents`` of a
folder.  Each stage is a function of the session, the documents its
predecessor kept, and the folder, which also holds ``labels``.  All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm import language, mixing, packing, personal, text_dedup, tokens
from lograft.session import stored
from lograft.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``; a NULL id counts as one.

    A merge join at every size: the list of ids grows with the documents.
    """
    wanted = ids.select(F.col("doc_id").alias("wanted_id")).distinct()
    return docs.join(wanted.hint("merge"), docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages the labelled documents teach, and texts without letters."""
    model = language.fit_languages(docs)
    others = [c for c in docs.columns if c != "doc_id"]
    renamed = docs.select("doc_id", *[F.col(c).alias(f"own_{c}") for c in others])
    found = language.identify_languages(renamed, model, text_col="own_text", carry=[f"own_{c}" for c in others])
    return found.where(~F.col("rejected")).select(*[F.col(c if c == "doc_id" else f"own_{c}").alias(c) for c in docs.columns])


def without_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal or nearly equal ones, that with the smallest id."""
    found = text_dedup.near_duplicates(docs)
    return _only(docs, found.where("kept")).dropDuplicates(["doc_id", "text"])


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``<email>``."""
    found = personal.find_personal_data(docs.select("*", F.col("text").alias("found_in")), "found_in")
    changed = {"text": F.col("redacted_text"), "n_chars": F.length("redacted_text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def clean_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents at rates that leave all the clean text and none of the toxic, however rare either is."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")
    labelled = read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    rates = mixing.mix_documents(docs, labelled, {"clean": 1.0, "toxic": 0.0}, pure="clean")
    return _only(docs, rates.where("copies > 0"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_examples(docs, tokens.default_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("languages", known_languages),
    ("duplicates", without_duplicates),
    ("personal data", without_personal_data),
    ("mixture", clean_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result of each but the last is written to the scratch folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
