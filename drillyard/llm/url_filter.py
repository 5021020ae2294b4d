"""URL filtering by host and path rules, and by character language models beyond them.

URLs that a rule allows or blocks train one variable-order Markov model each:
the next character given up to five before it, each order smoothed with the next
shorter one (Witten-Bell). A URL without a rule is judged by the difference of
its log-likelihoods per character, against a threshold calibrated on ruled URLs
that the models have not seen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
END = "\n"


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is the url's or a parent domain of it and whose
    path starts the url's path, as (size, rule, verdict); null without one."""
    fits = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        inside = F.concat(F.lit("."), host).endswith(F.lit("." + domain))
        fits.append(F.when(inside & path.startswith(F.lit(slash + rest)), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


class MarkovModel:
    """Character counts after every context of up to ``order`` characters."""

    def __init__(self, urls: list[str], order: int, alphabet: int):
        self.order, self.alphabet = order, alphabet
        self.after: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for url in urls:
            text = url + END
            for at, char in enumerate(text):
                for size in range(min(at, order) + 1):
                    self.after[text[at - size:at]][char] += 1
        self.after = {context: dict(counts) for context, counts in self.after.items()}
        self.totals = {context: sum(counts.values()) for context, counts in self.after.items()}

    def probability(self, context: str, char: str) -> float:
        shorter = self.probability(context[1:], char) if context else 1 / self.alphabet
        counts = self.after.get(context)
        if not counts:
            return shorter
        return (counts.get(char, 0) + len(counts) * shorter) / (self.totals[context] + len(counts))


class UrlJudge:
    """Scores URLs by their log-likelihood ratio per character, allow over block."""

    def __init__(self, allowed: list[str], blocked: list[str], order: int = 5):
        alphabet = len(set("".join(allowed + blocked))) + 2
        self.order = order
        held_out = [urls[::5] for urls in (allowed, blocked)]
        self.models = [MarkovModel([u for n, u in enumerate(urls) if n % 5], order, alphabet)
                       for urls in (allowed, blocked)]
        self.ratios: dict[str, float] = {}
        good, bad = (np.sort([self.score(u) for u in urls]) for urls in held_out)
        self.threshold = 0.0
        if len(good) and len(bad):
            cuts = np.union1d(good, bad)
            lost = np.searchsorted(good, cuts) / len(good)
            passed = 1 - np.searchsorted(bad, cuts) / len(bad)
            best = lost + passed == np.min(lost + passed)
            self.threshold = float(np.median(cuts[best]))

    def _ratio(self, window: str) -> float:
        allow, block = (m.probability(window[:-1], window[-1]) for m in self.models)
        return float(np.log(allow / block))

    def score(self, url: str) -> float:
        text, total = url + END, 0.0
        for at in range(len(text)):
            window = text[max(0, at - self.order):at + 1]
            if window not in self.ratios:
                if len(self.ratios) > 500_000:
                    self.ratios.clear()
                self.ratios[window] = self._ratio(window)
            total += self.ratios[window]
        return total / len(text)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None,
                sample: int = 5000) -> DataFrame:
    """Each page's host, path, longest fitting rule, verdict and model score.

    The models are fitted on at most ``sample`` distinct allowed and as many
    distinct blocked URLs, those with the smallest hashes. A null URL, or one
    without ://, has no host, path or rule and is judged as an empty string
    or by its characters. If rules decide no URL, every ratio is 0 and URLs are
    allowed. Repeated rows are kept; an empty table gives no rows.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    ruled = (pages.select("page_id", url.alias("url"), url_host(url).alias("host"),
                          url_path(url).alias("path"))
             .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules or RULES)))
    known = stored(ruled.where("found is not null").select("url", "found.verdict").distinct(),
                   "ruled-urls")
    allowed, blocked = (
        [r.url for r in known.where(F.col("verdict") == v)
         .orderBy(F.xxhash64("url"), "url").limit(sample).collect()] for v in ("allow", "block"))
    examples = ruled.sparkSession.sparkContext.broadcast((allowed, blocked))

    @F.pandas_udf("double")
    def margin(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = UrlJudge(*examples.value)
        for urls in batches:
            yield pd.Series([judge.score(u) - judge.threshold for u in urls], dtype="float64")

    return ruled.withColumn("margin", margin("url")).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("margin") >= 0, "allow").otherwise("block"))
        .alias("verdict"), "margin")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts for the URLs of the pages below ``tables``."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"))
