"""Document rates that bring a corpus to target shares of its domains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.session import stored

SLOTS = 1 << 15
#: Posteriors are kept to hundredths, so documents fall into a bounded number of cells.
STEP = 100
#: The part of a pure domain's labelled documents whose traces of other domains count as none.
TRACED = 0.99


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Hashed words of the lower-cased whole text (``bag``) and their number (``tokens``)."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    df = docs.withColumn("words", words).withColumn("tokens", F.size("words").cast("long"))
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="words", outputCol="bag").transform(df).drop("words")


def fit_domains(
    docs: DataFrame, labelled: DataFrame, domains: list[str], pure: str | None = None, sample_rows: int = 10_000
) -> tuple[LogisticRegressionModel | None, float]:
    """A classifier of words, learned from ``labelled`` (``doc_id, domain``), and its trace.

    It learns from at most ``sample_rows`` labelled documents, chosen by a
    hash of the id.  None if fewer than two domains have documents.  The trace
    is how much of the other domains it sees in documents labelled ``pure``.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    taught = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows
    rows = stored(_with_words(taught, "text").select("bag", number.cast("double").alias("label")))
    if rows.select("label").distinct().count() < 2:
        return None, 0.0
    model = LogisticRegression(featuresCol="bag", maxIter=40, regParam=0.01, elasticNetParam=1.0, family="multinomial").fit(rows)
    if pure is None:
        return model, 0.0
    k = domains.index(pure)
    if k >= model.numClasses:
        return model, 0.0
    others = 1 - vector_to_array("probability")[k]
    return model, model.transform(rows.where(F.col("label") == k)).agg(F.percentile(others, F.lit(TRACED))).first()[0] or 0.0


def _rate(posterior: Column, errors: list[list[float]], most: float) -> Column:
    """The rate after the steps taken so far: each moves against the error and back into [0, most]."""
    if not errors:
        return F.lit(min(1.0, most))
    steps = F.array(*[F.array(*[F.lit(float(x)) for x in e]) for e in errors])

    def step(rate: Column, error: Column) -> Column:
        slope = F.aggregate(F.zip_with(posterior, error, lambda p, e: p * e), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate - slope))

    return F.aggregate(steps, F.lit(min(1.0, most)), step)


def fit_rates(scored: DataFrame, targets: Mapping[str, float], most: float, steps: int = 30, tolerance: float = 0.002) -> list[list[float]]:
    """The gradient steps of a nonnegative least-squares fit.

    ``scored`` holds ``tokens`` and ``posterior``.  The fit looks for rates in
    [0, most] whose expected tokens per domain come nearest to the target
    shares of the largest total that needs no rate above ``most``.  Every step
    is one aggregation over the cells of equal posteriors.
    """
    cells = stored(scored.groupBy("posterior").agg(F.sum("tokens").alias("tokens")).coalesce(1))  # at most one row per cell
    part = [F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(len(targets))]
    held = [float(x or 0) for x in cells.agg(*part).first()]
    shares = [w / (sum(targets.values()) or 1) for w in targets.values()]
    total = min([most * h / w for h, w in zip(held, shares, strict=True) if w > 0], default=0.0)
    errors: list[list[float]] = []
    while len(errors) < steps:
        rate = _rate(F.col("posterior"), errors, most)
        now = cells.select("tokens", "posterior", rate.alias("rate")).agg(*[F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("rate")) for i in range(len(targets))]).first()
        error = [(float(x or 0) - w * total) / h if h else 0.0 for x, w, h in zip(now, shares, held, strict=True)]
        if max(map(abs, error)) < tolerance:
            break
        errors.append(error)
    return errors


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], most: float = 1.0, pure: str | None = None) -> DataFrame:
    """Give every document the rate at which to draw it for a target mixture.

    ``docs`` holds ``doc_id`` and ``text``; ``labelled`` gives the domain of
    some documents (``doc_id, domain``); ``targets`` names the domains and
    their shares of all tokens.  A document belongs to each domain to the
    degree its words suggest, so no hard assignment is needed.

    The classifier sees a trace of every domain in any text.  For the domain
    named ``pure`` that trace is measured on its labelled documents, and a
    document with no more of the other domains than that belongs to it alone.
    With all of the target on ``pure``, such documents are drawn at the full
    rate, however rare the other domains are.

    Returns ``doc_id, tokens, posterior, rate, copies``, one row per input
    row.  ``posterior`` follows the order of ``targets``.  ``copies`` rounds
    the rate by a hash of the id and text, so that over many documents the
    copies add up to the rates.  A NULL text has no words; a NULL id is
    allowed.  If the labels know fewer than two domains, every rate is 1 (or
    ``most``, if less).
    """
    domains = list(targets)
    rows = docs.select("doc_id", "text")
    model, trace = fit_domains(rows, labelled, domains, pure)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = _with_words(rows.withColumn("draw", draw), "text")
    if model is None:
        scored, errors = words.withColumn("posterior", F.array(*[F.lit(0.0)] * len(domains))), []
    else:
        given = F.transform(vector_to_array("probability"), lambda p: F.round(p * STEP) / STEP)
        spare = F.array_repeat(F.lit(0.0), len(domains) - model.numClasses)
        posterior = F.concat(given, spare)
        if pure is not None and domains.index(pure) < model.numClasses:
            alone = F.array(*[F.lit(float(d == pure)) for d in domains])
            posterior = F.when(1 - vector_to_array("probability")[domains.index(pure)] <= trace, alone).otherwise(posterior)
        scored = stored(model.transform(words).select("doc_id", "tokens", "draw", posterior.alias("posterior")))
        errors = fit_rates(scored, targets, most)
    return scored.withColumn("rate", _rate(F.col("posterior"), errors, most)).select(
        "doc_id", "tokens", "posterior", "rate", F.floor(F.col("rate") + F.col("draw")).cast("int").alias("copies")
    )
