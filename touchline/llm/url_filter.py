"""Judging URLs by allow and block rules and, where none fits, by a character language model.

Two variable-order Markov models, one of accepted and one of rejected URLs, give the log-likelihood
of each character after the ones before it. A context that was rarely seen leans on the next shorter
one. A URL's score is the mean difference of the two log-likelihoods per character; the threshold is
the one that separates the learned URLs best. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters the models tell apart; digits count as one, and all others as one more.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-?"
SIZE = len(SYMBOLS) + 1

#: Characters of context at most, which bounds the model at SIZE ** (CONTEXT + 1) numbers.
CONTEXT = 2

#: Weight of the next shorter context, as if seen so many times.
BACKING = 2.0

#: The threshold is looked for in steps of 1 / STEPS between scores of -REACH and REACH.
STEPS, REACH = 200, 10


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain, and a path that starts with its path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _grams(url: Column) -> Column:
    """For each character of a URL without its scheme: the number of its symbol after up to CONTEXT others."""
    text = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    characters = F.filter(F.split(F.translate(text, "123456789", "0" * 9), ""), lambda c: c != "")
    symbols = F.transform(characters, lambda c: (F.position(c, F.lit(SYMBOLS)) + SIZE - 1) % SIZE)

    def gram(symbols: Column, last: Column, at: Column) -> Column:
        before = (F.coalesce(F.get(symbols, at - k), F.lit(0)) * SIZE**k for k in range(1, CONTEXT + 1))
        return sum(before, last)

    # an array around the symbols lets the inner function use them without computing them again
    return F.transform(F.array(symbols), lambda own: F.transform(own, lambda c, i: gram(own, c, i)))[0]


def _log_ratios(learned: DataFrame) -> DataFrame:
    """``(gram, ratio)`` for every possible gram: log p(accepted) - log p(rejected) of its last character.

    ``learned`` has ``grams`` and ``accepted``. The probability after a context of k characters counts
    the one after k - 1 as BACKING more sightings, down to equal chances.
    """
    seen = learned.select(F.explode("grams").alias("gram"), F.col("accepted").cast("long").alias("good"), (~F.col("accepted")).cast("long").alias("bad"))
    counts = seen.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).checkpoint()
    model = learned.sparkSession.range(1).select(F.lit(0).cast("long").alias("shorter"), F.lit(1 / SIZE).alias("p_good"), F.lit(1 / SIZE).alias("p_bad"))
    for k in range(CONTEXT + 1):
        size = SIZE ** (k + 1)
        own = counts.groupBy((F.col("gram") % size).cast("long").alias("id")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        after = own.groupBy((F.col("id") / SIZE).cast("long").alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        grid = learned.sparkSession.range(size).select("id", (F.col("id") / SIZE).cast("long").alias("context"), (F.col("id") % SIZE**k).alias("shorter"))

        def chance(kind: str) -> Column:
            seen, total = F.coalesce(kind, F.lit(0)), F.coalesce(f"all_{kind}", F.lit(0))
            return ((seen + BACKING * F.col(f"p_{kind}")) / (total + BACKING)).alias(f"p_{kind}")

        model = (grid.join(own, "id", "left").join(after, "context", "left").join(model, "shorter")
                 .select(F.col("id").alias("shorter"), chance("good"), chance("bad")))
    return model.select(F.col("shorter").alias("gram"), (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def _scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``(url, score)`` of each distinct URL that has characters: the mean log-ratio per character."""
    grams = urls.select("url", F.explode(_grams(F.col("url"))).alias("gram"))
    return grams.join(F.broadcast(ratios), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The lowest score to allow: where the shares of accepted and of rejected URLs below differ most.

    If either kind is missing, every score is high enough.
    """
    step = F.greatest(F.lit(-REACH * STEPS), F.least(F.lit(REACH * STEPS), F.floor(F.col("score") * STEPS)))
    steps = scored.groupBy(step.alias("step")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    up_to, all_ = Window.orderBy("step"), Window.partitionBy()  # a few thousand steps at most
    gap = F.sum("bad").over(up_to) / F.nullif(F.sum("bad").over(all_), F.lit(0)) - F.sum("good").over(up_to) / F.nullif(F.sum("good").over(all_), F.lit(0))
    best = steps.select("step", gap.alias("gap")).agg(F.max_by("step", "gap")).first()[0]
    return -math.inf if best is None else (best + 1) / STEPS


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``) of each URL.

    ``rules`` maps ``host/path`` to a verdict. The models learn from all URLs that a rule fits and judge
    the others. Null URLs have an empty host and path and score 0; where no rule fits any URL of one
    kind, there is nothing to tell the kinds apart and the others are allowed. Columns of ``pages`` with
    the new columns' names are replaced.
    """
    parts = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    urls = ruled.where(F.col(url).isNotNull()).groupBy(F.col(url).alias("url")).agg(F.first(said == "allow").alias("accepted"))
    learned = urls.where("accepted is not null")
    ratios = _log_ratios(learned.select(_grams(F.col("url")).alias("grams"), "accepted")).checkpoint()
    scores = _scores(urls, ratios).checkpoint()
    threshold = _threshold(learned.join(scores, "url"))
    scored = ruled.drop("score").join(scores.withColumnRenamed("url", "_scored_url"), F.col(url) == F.col("_scored_url"), "left").drop("_scored_url")
    scored = scored.withColumn("score", F.coalesce("score", F.lit(0.0)))
    return scored.withColumn("verdict", F.coalesce(said, F.when(F.col("score") < threshold, "block").otherwise("allow")))
