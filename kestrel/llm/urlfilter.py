"""URL filter: host and path rules, then a character model for the rest, in
DataFrame operations only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: What the models read: letters, one sign for digits and four more; others are "~".
SIGNS = string.ascii_lowercase + "0./-_~"
#: Weight of the shorter context when a longer one is estimated, in characters.
BACK_OFF = 8.0


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain of it
    and with which the path starts; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(host: Column, path: Column, order: int) -> Column:
    """Every character of the address with the ``order`` characters before it."""
    text = F.translate(F.lower(F.concat(host, path)), string.digits, "0" * 10)
    text = F.concat(F.lit("/" * order), F.regexp_replace(text, r"(?s)[^a-z0./_\-]", "~"), F.lit("~"))
    return F.transform(F.sequence(F.lit(1), F.char_length(text) - order), lambda i: F.substr(text, i, F.lit(order + 1)))


def character_weights(addresses: DataFrame, order: int = 2) -> DataFrame:
    """For every ``gram`` the log ratio ``weight`` of its last character's
    probability in allowed and in blocked addresses.

    ``addresses`` has ``host``, ``path`` and ``label`` (allow, block or null). The
    context is as long as the counts support: each length is smoothed with the
    next shorter one, down to single characters. The result has at most
    ``len(SIGNS) ** (order + 1)`` rows, 32,768 by default, whatever the input.
    """
    seen = addresses.select("label", F.explode(_grams(F.col("host"), F.col("path"), order)).alias("gram"))
    table = seen.groupBy("gram").agg(*[F.count(F.when(F.col("label") == c, 1)).alias(c) for c in ("allow", "block")])
    log_of = {}
    for label in ("allow", "block"):
        chance = F.lit(1.0 / len(SIGNS))
        for length in range(order + 1):
            end = F.substr("gram", F.lit(order + 1 - length), F.lit(length + 1))
            context = F.substr("gram", F.lit(order + 1 - length), F.lit(length)) if length else F.lit("")
            n = F.sum(label).over(W.partitionBy(end))
            of = F.sum(label).over(W.partitionBy(context))
            table = table.withColumn(f"{label}_{length}", (n + BACK_OFF * chance) / (of + BACK_OFF))
            chance = F.col(f"{label}_{length}")
        log_of[label] = F.ln(chance)
    return table.select("gram", (log_of["allow"] - log_of["block"]).alias("weight"))


def best_threshold(scores: DataFrame) -> DataFrame:
    """One row with the ``threshold`` at which the rates of allowed and blocked
    addresses on the right side are highest together. Scores are counted in steps
    of 0.01. With only one kind of label nothing is blocked or nothing allowed."""
    steps = scores.where("label is not null").groupBy(F.round("score", 2).alias("score"))
    steps = steps.agg(*[F.count(F.when(F.col("label") == c, 1)).alias(c) for c in ("allow", "block")])
    everything, below = W.partitionBy(F.lit(1)), W.partitionBy(F.lit(1)).orderBy("score")
    blocked = F.sum("block").over(below) / F.greatest(F.sum("block").over(everything), F.lit(1))
    lost = F.sum("allow").over(below) / F.greatest(F.sum("allow").over(everything), F.lit(1))
    return steps.select("score", (blocked - lost).alias("gain")).agg(
        F.coalesce(F.max_by(F.when(F.col("gain") > 0, F.col("score") + 0.005), "gain"), F.lit(float("-inf"))).alias("threshold")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", order: int = 2) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps ``host/path-start`` to ``allow`` or ``block``. Where none fits,
    two smoothed character models decide, counted over all addresses that the
    rules allow and block: the mean log ratio a character against a threshold
    that fits the labelled addresses best. Returns ``id_col``, ``host``, ``path``,
    ``rule`` (or null), ``score`` and ``verdict``. A URL that is null or has no
    ``://`` has an empty host and path and is judged by its lack of characters;
    without any labelled address everything is allowed.
    """
    url = F.col(url_col)
    named = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    of_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        of_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(of_rule)
    named = named.withColumn("label", of_rule)
    weights = F.broadcast(character_weights(named, order))  # its rows are bounded by the alphabet
    scored = named.select("*", F.explode(_grams(F.col("host"), F.col("path"), order)).alias("gram")).join(weights, "gram")
    scored = scored.groupBy(id_col, "host", "path", "rule", "label").agg(F.avg("weight").alias("score"), F.count("*").alias("n"))
    # repeated rows meet in one group, which holds the characters of each
    times = (F.col("n") / F.size(_grams(F.col("host"), F.col("path"), order))).cast("int")
    scored = scored.select("*", F.explode(F.array_repeat(F.lit(1), times)).alias("row"))
    bar = F.broadcast(best_threshold(scored))  # one row
    verdict = F.coalesce("label", F.when(F.col("score") > F.col("threshold"), "allow").otherwise("block"))
    return scored.crossJoin(bar).select(id_col, "host", "path", "rule", "score", verdict.alias("verdict"))
