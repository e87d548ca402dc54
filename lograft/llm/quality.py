"""Quality rules for documents: measures of each text, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.session import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WHITE = " \t\n\x0b\f\r"
WINDOW = 8
#: Copies of the few frequent lines, over which the documents that hold one are spread.
SALTS = 16


def _once(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once, however often ``fn`` reads it."""
    return F.get(F.transform(F.array(value), fn), 0)


def _paired(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return _once(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda x, y: F.xxhash64(x, y)))


def _first(hashes: Column, width: int) -> Column:
    """Without the last places, where fewer than ``width`` words are left."""
    return F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == F.get(s, other)["h"], F.lit(False))
        return F.sort_array(F.filter(F.transform(s, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"])), lambda i: i.isNotNull()))

    def total(at: Column) -> Column:
        widths = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda a, x: a + x)

    return _once(_once(placed, starts), total)


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One narrow row per document: its measures, and a hash and length of every line."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE))
    split = rows.select(
        "doc_id", "host",
        F.xxhash64("text").alias("content"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("worded"),
        # Lines are equal without outer white space, upper case and the digits of numbers.
        F.split(F.regexp_replace(F.lower("text"), "[0-9]", "0"), "\n").alias("plain"),
    )
    fours = _paired(_paired(F.transform("words", lambda w: F.xxhash64(w)), 1), 2)
    hashed = split.select("*", _first(fours, 4).alias("fours"))
    # A window of eight that occurs twice has five runs of four that do.
    repeats = F.size("fours") - F.size(F.array_distinct("fours")) > WINDOW - 4
    lines = F.transform(
        F.transform("plain", lambda x: F.btrim(x, F.lit(WHITE))),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), F.length(x).cast("long").alias("chars")),
    )
    return hashed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", "content",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(_first(_paired(F.col("fours"), 4), 5))).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.filter(lines, lambda x: x["chars"] > 0).alias("lines"),
    )


def judge_documents(
    docs: DataFrame,
    line_share: float = 0.02,
    line_documents: int = 10,
    least_left: float = 0.5,
    least_words: int = 20,
    repeat_percent: int = 30,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Measure every document, find lines that its host repeats everywhere, and reject what is left of too little.

    A line is removed when at least ``line_documents`` different texts of its
    host hold it, and at least ``line_share`` of the host's different texts.
    Lines are compared without case and outer white space, and all digits are
    equal.  A document is rejected when less than ``least_left`` of the
    characters of its lines remain, and when it fails a rule of its own: fewer than ``least_words`` words, or more than ``repeat_percent`` of them in
    windows of eight words that the text holds twice.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, removed_lines, removed_chars, base_failed, kept``, one row
    per input row; :func:`without_lines` cuts the removed lines out of a text.
    ``removed_lines`` counts lines from 0.  A NULL text counts as empty, and
    empty texts are rejected for want of words.  Documents with a NULL host are
    one host.  Equal texts count once for their lines, and repeated rows are
    judged alike.  An empty table gives no rows.
    """
    rows = stored(_measured(docs, id_col, text_col, host_col))
    lines = rows.select("row", "host", "content", F.explode("lines").alias("l")).select("row", "host", "content", "l.*")
    texts = rows.groupBy("host").agg(F.countDistinct("content").alias("texts"))
    counts = lines.groupBy("host", "hash").agg(F.countDistinct("content").alias("n")).where(F.col("n") >= line_documents)
    frequent = counts.join(texts, "host").where(F.col("n") >= line_share * F.col("texts"))
    # A line may be in a third of all documents, so those are dealt to several tasks.
    spread = frequent.select("host", "hash", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = lines.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(spread, ["host", "hash", "salt"])
    removed = found.groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"), F.sum("chars").alias("removed_chars"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    return (
        rows.select("*", chars.alias("chars")).drop("lines").join(removed, "row", "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("chars") - F.col("removed_chars") >= least_left * F.col("chars")))
        .drop("row", "host", "content", "chars")
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose numbers ``removed`` lists; NULL for a NULL text."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(removed, i)), "\n")
