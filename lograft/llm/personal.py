"""Personal data in texts: plain formats, and looser candidates judged by boosted trees.

Everything is built from Spark's own expressions.  The trees are trained with
Spark ML and then written out as one column expression, so scoring needs no
join and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.session import stored

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
#: Formats that count whenever their check passes.  A match can only begin where a run of its characters does, or where the last match ended; that saves retries inside long runs.
PLAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser formats, which may overlap the plain ones; the trees decide on them.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){2}[./_][0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[\x20./-]\(?[0-9]{2,5}\)?){2,5}(?![0-9])",
}
#: A cheap test that a text can hold the format at all.
HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINT = {"email": r"[(\[]at[)\]]", "ip": "[0-9A-Fa-f]:[0-9A-Fa-f]", "card": "[0-9]{4}[./_][0-9]{4}", "phone": r"[0-9]\)?[ ./-]\(?[0-9]"}
CUES = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|visa|pay|ip|addr|address|host|server)[^\n]{0,12}$"
FEATURES = ("is_email", "is_ip", "is_card", "is_phone", "digits", "letters", "marks", "passes", "glued_before", "glued_after", "cued")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes(kind: str, found: Column) -> Column:
    """The check that a match of the plain format must pass."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)"), F.lit(999)) <= 255)
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """Every match with its place in code points and the text around it.

    The parts between matches give the places: a match starts where the parts
    and matches before it end.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.length(m["found"])
        span = F.struct(
            begin.alias("start"), end.alias("end"), m["found"].alias("found"),
            F.right(m["gap"], F.lit(24)).alias("before"), F.left(m["next"], F.lit(8)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("found"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))
    whole = F.filter(pieces, lambda m: m["found"].isNotNull())
    return F.when(text.rlike(hint), F.aggregate(whole, start, add, lambda s: s["out"])).otherwise(none)


def _features(kind: str, s: Column) -> list[Column]:
    """What the trees see of a candidate: its format and its surroundings."""
    found, yes = s["found"], lambda c: F.coalesce(c, F.lit(False)).cast("double")
    digits = F.length(_digits(found))
    check = {"ip": found.contains(":") | passes("ip", found), "email": found.rlike(r"[A-Za-z]{2,}$")}.get(kind)
    return [
        *[F.lit(float(kind == k)) for k in KINDS],
        digits.cast("double"),
        F.length(F.regexp_replace(found, "[^A-Za-z]", "")).cast("double"),
        F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")).cast("double"),
        yes(passes(kind, found) if check is None else check),
        yes(s["before"].rlike("[A-Za-z0-9._/=-]$")),
        yes(s["after"].rlike("^[A-Za-z0-9_/=-]")),
        yes(s["before"].rlike(CUES)),
    ]


@dataclass
class CandidateModel:
    """Boosted trees over ``FEATURES`` and the probability from which a candidate counts."""

    trees: list[tuple[float, tuple]]
    threshold: float

    def accepts(self, features: list[Column]) -> Column:
        def value(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, split, left, right = node
            return F.when(features[feature] <= split, value(left)).otherwise(value(right))

        margin = sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def _read_trees(model) -> list[tuple[float, tuple]]:
    """Spark's printed form of the trees as nested (feature, split, left, right) or (value,)."""

    def node(lines: list[str]) -> tuple:
        line = lines.pop(0)
        if said := re.match(r"\s*Predict: (\S+)", line):
            return (float(said[1]),)
        said = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line)
        left = node(lines)
        lines.pop(0)  # the matching Else
        return int(said[1]), float(said[2]), left, node(lines)

    return [(w, node(t.toDebugString.strip().split("\n")[1:])) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def fit_candidates(found: DataFrame, sample_rows: int = 20_000, precision: float = 0.98) -> CandidateModel | None:
    """Learn to judge loose candidates from texts' own plain matches.

    ``found`` has a column of spans per kind.  At most ``sample_rows`` rows
    with spans are used.  Their matches, as written and rewritten in a looser
    format, are the positive examples.  Damaged copies are the negative ones:
    with wrong or missing digits, or inside a longer token.  A tenth of the
    examples calibrates the threshold: the lowest at which the share of true
    ones reaches ``precision``.  None if there is nothing to learn from.
    """
    some = found.where(" or ".join(f"size({k}) > 0" for k in KINDS)).select(*KINDS).limit(sample_rows)
    looser = {
        "email": lambda f: F.regexp_replace(f, "@", " (at) "),
        "ip": lambda f: f,
        "card": lambda f: F.regexp_replace(_digits(f), "([0-9]{4})(?=[0-9])", "$1."),
        "phone": lambda f: F.regexp_replace(f, r"^\+[0-9]{1,3}[ .-]?", ""),
    }
    damaged = {
        "email": lambda f: F.concat(F.regexp_replace(f, r"[A-Za-z]+$", ""), F.lit("7")),
        "ip": lambda f: F.concat(F.lit("7"), F.lit("99"), f),
        "card": lambda f: F.concat(F.regexp_replace(f, "[0-9]$", ""), ((F.right(f, F.lit(1)).try_cast("int") + 5) % 10).cast("string")),
        "phone": lambda f: F.concat(F.left(f, F.lit(4)), F.lit("-12")),
    }
    rows = None
    for kind in KINDS:
        s = some.select(F.explode(kind).alias("s")).select("s.*")
        glued = s.withColumn("before", F.concat("before", F.lit("a9")))
        for df, change, label in ((s, None, 1.0), (s, looser[kind], 1.0), (s, damaged[kind], 0.0), (glued, looser[kind], 0.0)):
            df = df if change is None else df.withColumn("found", change(F.col("found")))
            cols = {c: F.col(c) for c in ("found", "before", "after")}
            part = df.select(*[f.alias(n) for f, n in zip(_features(kind, cols), FEATURES, strict=True)], F.lit(label).alias("label"), F.xxhash64("found", "before").alias("draw"))
            rows = part if rows is None else rows.unionByName(part)
    rows = stored(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features", "label", "draw"))
    train, check = rows.where("pmod(draw, 10) > 0"), rows.where("pmod(draw, 10) = 0")
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(train)
    scored = model.transform(check).select(F.round(vector_to_array("probability")[1], 2).alias("p"), "label")
    right = total = 0.0
    threshold = 0.95
    for r in scored.groupBy("p").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("p")).collect():  # at most 101 rows
        right, total = right + r["right"], total + r["n"]
        if right >= precision * total and r["p"] >= 0.5:
            threshold = r["p"] - 0.005
    return CandidateModel(_read_trees(model), threshold)


def _redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        clear = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        out = F.when(s["start"] >= state["at"], clear).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, start, add, rest)).otherwise(text)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the personal data found in each whole text, and the text without it.

    Matches of the plain formats count if they pass their check: octets up to
    255, 13 to 19 digits with a right check digit, 9 to 15 digits.  Looser
    candidates that overlap none of them count if the boosted trees accept
    them.

    Returns all rows and columns of ``docs`` with two arrays and a text more:
    ``plain_spans`` and ``spans`` of ``kind, start, end`` (code points, end
    exclusive), ordered by kind and start, and ``redacted_text``.  A column of
    such a name in ``docs`` is replaced.  A NULL text has no spans and stays
    NULL.
    """
    work = {k: f"_{k}_found" for k in KINDS}
    base = docs.drop("plain_spans", "spans", "redacted_text").withColumn("_doc_text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    text = F.col("_doc_text")

    def passing(kind: str) -> Column:
        return F.filter(work[kind], lambda s: passes(kind, s["found"]))

    def matched(df: DataFrame) -> DataFrame:
        raw = df.withColumns({work[k]: _spans(text, PLAIN[k], HINT[k]) for k in KINDS})
        return raw.withColumns({work[k]: passing(k) for k in KINDS})

    found = matched(base)
    model = fit_candidates(matched(base.select("_doc_text")).select(*[F.col(work[k]).alias(k) for k in KINDS]))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    found = found.withColumn("plain_spans", F.concat(*[named(k, F.col(work[k])) for k in KINDS]))
    if model is None:
        found = found.withColumn("spans", F.col("plain_spans"))
    else:
        free = lambda s: ~F.exists("plain_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        loose = {k: f"_{k}_loose" for k in KINDS}
        found = found.withColumns({loose[k]: F.filter(_spans(text, LOOSE[k], LOOSE_HINT[k]), free) for k in KINDS})

        def accepted(kind: str) -> Column:
            return F.filter(loose[kind], lambda s: model.accepts(_features(kind, s)))

        found = found.withColumn("spans", F.concat(*[F.array_sort(F.concat(named(k, F.col(work[k])), named(k, accepted(k)))) for k in KINDS])).drop(*loose.values())
    redacted = F.when(F.col(text_col).isNotNull(), _redacted(text, F.col("spans")))
    return found.withColumn("redacted_text", redacted).drop("_doc_text", *work.values())
