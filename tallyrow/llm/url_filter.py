"""Judge page addresses by site rules and by a weighted vocabulary.

A site rule decides for its host, all subdomains and the paths it names; the
longest fitting rule wins. Only addresses without a rule are searched for
vocabulary terms, with one Aho-Corasick scan. Every term has a weight, and an
address is rejected once its different terms weigh 1 together: a single strict
term does, soft terms only with others. A term counts only as a whole word.

The vocabulary built in is a start; ``vocabulary`` reads one from a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.tables import read

#: Site rules: host and path, with the verdict.
SITE_RULES: dict[str, str] = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "camgirls", "camgirl", "escorts", "escort", "nudes", "milf", "bdsm", "casino", "slots", "sportsbook",
    "viagra", "cialis", "levitra", "xanax", "steroids", "warez", "keygen", "phishing", "spam", "malware", "ransomware", "spyware", "carding", "fakeid")
SOFT_TERMS = (
    "ads", "ad", "adserver", "track", "tracker", "tracking", "click", "clicks", "banner", "popup", "promo", "affiliate", "sponsored", "bet", "bets", "betting",
    "bonus", "jackpot", "lottery", "poker", "roulette", "adult", "sexy", "sex", "nude", "dating", "singles", "loan", "loans", "payday", "forex", "pills",
    "pharmacy", "diet", "crack", "cracked", "torrent", "torrents", "proxy", "download", "free", "cheap", "replica")
#: Weight of every term; two different soft terms reject an address.
VOCABULARY: dict[str, float] = dict.fromkeys(SOFT_TERMS, 0.5) | dict.fromkeys(STRICT_TERMS, 1.0)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(terms: DataFrame) -> dict[str, float]:
    """Weights from a table with ``term`` and ``weight``; of repeated terms the largest counts, nulls are left out.

    The table has to fit into memory, since every task searches for all of it.
    """
    lower = F.translate("term", UPPER, LOWER).alias("term")
    rows = terms.where("term != '' AND weight IS NOT NULL").groupBy(lower).agg(F.max("weight").alias("weight"))
    return {r["term"]: float(r["weight"]) for r in rows.collect()}


@lru_cache(maxsize=4)
def _automaton(terms: frozenset[tuple[str, float]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def term_hits(url: str, terms: frozenset[tuple[str, float]]) -> dict[str, float]:
    """The different terms that stand in ``url`` as whole words, with their weights."""
    hits = {}
    for last, (term, weight) in _automaton(terms).iter(url) if terms else ():
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1 : last + 2].isalnum():
            hits[term] = weight
    return hits


def site_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, rest = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge(pages: DataFrame, rules: Mapping[str, str] = SITE_RULES, terms: Mapping[str, float] = VOCABULARY) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``n_terms`` and their ``weight`` per row.

    A null address, or one without ``://``, has an empty host and path and fits
    no rule; a null one holds no terms and is allowed. Terms are counted only
    where no rule decides. Repeated rows are each judged; other columns are left
    out.
    """
    wanted = frozenset(terms.items())

    @F.pandas_udf("n_terms int, weight double")
    def weigh(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            hits = [term_hits(u, wanted) if u else {} for u in batch.fillna("")]
            yield pd.DataFrame({"n_terms": pd.Series(map(len, hits), dtype="int32"), "weight": pd.Series([sum(h.values()) for h in hits], dtype="float64")})

    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    judged = pages.select("page_id", "url", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    judged = judged.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("terms", weigh(F.when(F.col("rule").isNull(), F.translate("url", UPPER, LOWER))))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    by_terms = F.when(F.col("terms.weight") >= 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"), "terms.n_terms", "terms.weight")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(read(spark, root, "pages"))
