"""Judging URLs by host and path rules.

Every URL is expanded into expressions: each suffix of its host joined with each
leading folder of its path.  Every rule has one such expression, its host with
the folder part of its path.  The two meet in an equi-join on a short hash; the
full digest and the rest of the rule's path are compared after it, and the
longest rule that fits decides.  The work per URL is bounded by its own depth
and does not grow with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.words import other_columns, quoted

#: Verdict for a URL that no rule fits.
DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def folder_of(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def _suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.", -1)
    deepest = F.least(F.size(labels), F.lit(most))
    return F.transform(F.sequence(F.lit(1), deepest), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def _folders(path: Column, most: int) -> Column:
    parts = F.split(path, "/", -1)
    deepest = F.least(F.size(parts) - 1, F.lit(most))
    return F.transform(
        F.sequence(F.lit(0), deepest), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's; the longest ``host`` + ``path`` wins, then the longest host, then
    ``block``.  ``rule`` is that string, or null where no rule fits; such a URL
    gets ``DEFAULT_VERDICT``, as does a null one or one without ``://``.

    Equal addresses are judged once, and a rule list too large to broadcast is
    joined by shuffling.
    """
    kept = [quoted(c) for c in other_columns(pages, ("host", "path", "rule", "verdict"))]
    judged = pages.select(F.struct(*kept).alias("kept") if kept else F.lit(None).alias("kept"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))

    listed = rules.select(
        lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).filter("rule_host is not null")
    depth = listed.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    keyed = listed.withColumn("rule_digest", _digest(F.col("rule_host"), folder_of(F.col("rule_path"))))
    keyed = keyed.withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))

    addresses = judged.select("host", "path").distinct()
    expressions = addresses.withColumn("suffix", F.explode(_suffixes(F.col("host"), depth[0] or 1)))
    expressions = expressions.withColumn("folder", F.explode(_folders(F.col("path"), depth[1] or 0)))
    expressions = expressions.select("host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
    met = expressions.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).join(keyed, "short")
    fits = met.filter((F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))
    best = fits.groupBy("host", "path").agg(F.max(order).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *[F.col(f"kept.{c}") for c in kept], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
