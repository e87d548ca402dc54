"""URL filtering by rules and by the shrunken reputation of hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct ``rule, action``, or NULL.

    A rule ``("example.net/en/", "allow")`` fits its host and all subdomains
    where the path starts with the rule's.  Rules are a short, hand-kept list.
    """
    out = F.lit(None).cast("struct<rule:string,action:string>")
    for rule, action in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))).otherwise(out)
    return out


def _strength(children: DataFrame) -> DataFrame:
    """One row ``strength``: how many outcomes a parent's rate is worth.

    A method-of-moments fit of the beta-binomial: ``children`` holds ``n``
    outcomes with ``bad`` hits under a parent rate ``p``.  Rates that scatter
    no more than chance allows give a strong prior, scattered ones a weak one.
    """
    q = F.col("p") * (1 - F.col("p"))
    spread = F.sum(F.when(q > 0, F.pow(F.col("bad") - F.col("n") * F.col("p"), 2) / q).otherwise(0.0) - F.col("n"))
    rho = spread / F.sum(F.col("n") * (F.col("n") - 1))
    return children.agg(F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(rho, F.lit(0.001)))).alias("rho")).select(
        (1 / F.col("rho") - 1).alias("strength")
    )


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad") -> DataFrame:
    """Posterior share of bad pages per host, with the levels above it.

    ``outcomes`` holds one labelled page a row.  A host's counts are shrunk
    towards its registered domain (the last two labels), the domain's towards
    its suffix (the last label), and the suffix's towards the overall rate,
    each by a beta prior whose strength the data give.  Rows with a NULL or
    empty host or a NULL outcome are left out.

    Returns ``level, name, alpha, beta``: the posterior of every host, domain
    and suffix seen, and of level ``all`` with an empty name.
    """
    hosts = (
        outcomes.where(F.col(bad_col).isNotNull() & (F.col(host_col) != ""))
        .groupBy(F.col(host_col).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(bad_col).cast("double")).alias("bad"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    top = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad")).select(
        F.lit("").alias("parent"), (F.col("bad") + 1).alias("alpha"), (F.col("n") - F.col("bad") + 1).alias("beta")
    )
    levels = [top.select(F.lit("all").alias("level"), F.col("parent").alias("name"), "alpha", "beta")]
    above = top
    for level, parent in (("suffix", F.lit("")), ("domain", F.col("suffix")), ("host", F.col("domain"))):
        counts = hosts.groupBy(F.col(level).alias("name"), parent.alias("parent")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        rated = counts.join(above, "parent").withColumn("p", F.col("alpha") / (F.col("alpha") + F.col("beta")))
        post = rated.crossJoin(F.broadcast(_strength(rated))).select(  # the strength is one row
            F.lit(level).alias("level"),
            "name",
            (F.col("p") * F.col("strength") + F.col("bad")).alias("alpha"),
            ((1 - F.col("p")) * F.col("strength") + F.col("n") - F.col("bad")).alias("beta"),
        )
        levels.append(post)
        above = post.select(F.col("name").alias("parent"), "alpha", "beta")
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    limit: float = 0.5,
    z: float = 1.645,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every page by the rules, else by its host's reputation.

    ``outcomes`` holds ``host`` and ``bad`` (0 or 1) of labelled pages.  A host
    is blocked when even the lower bound of its share of bad pages (``z``
    standard deviations below the posterior mean) is above ``limit``.  A host
    without outcomes takes the posterior of its domain, suffix or the whole.

    Returns ``page_id, host, path, rule, verdict, bad_share, bad_share_low``,
    one row per input row.  A NULL url, or one without ``://``, has an empty
    host and path, fits no rule and is judged by the overall rate.
    """
    p = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    known = host_reputation(outcomes)
    seen = p.select("host").distinct()
    asked = seen.select(
        "host",
        F.explode(F.array(
            F.struct(F.lit(3).alias("depth"), F.lit("host").alias("level"), F.col("host").alias("name")),
            F.struct(F.lit(2).alias("depth"), F.lit("domain").alias("level"), F.substring_index("host", ".", -2).alias("name")),
            F.struct(F.lit(1).alias("depth"), F.lit("suffix").alias("level"), F.substring_index("host", ".", -1).alias("name")),
            F.struct(F.lit(0).alias("depth"), F.lit("all").alias("level"), F.lit("").alias("name")),
        )).alias("q"),
    ).select("host", "q.*")
    a, b = F.col("best.alpha"), F.col("best.beta")
    rated = (
        asked.join(known, ["level", "name"])
        .groupBy("host")
        .agg(F.max(F.struct("depth", "alpha", "beta")).alias("best"))
        .select("host", (a / (a + b)).alias("bad_share"), F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("sd"))
        .select("host", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - z * F.col("sd")).alias("bad_share_low"))
    )
    ruled = p.join(rated, "host", "left").withColumn("hit", match_rule(F.col("host"), F.col("path"), rules))
    return ruled.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce(F.col("hit.action"), F.when(F.col("bad_share_low") > limit, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "bad_share", "bad_share_low",
    )
