"""URL filter: site rules first, then a weighted vocabulary searched by an Aho-Corasick automaton."""

from __future__ import annotations

import string
from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read

#: One of these blocks a page.
STRICT_TERMS = ("casino", "cheap-pills", "cialis", "escort", "malware", "porn", "spam-farm", "viagra", "warez", "xxx")
#: These are harmless alone; two different ones block a page.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "dating", "discount", "farm", "free", "hacked", "loans", "pills",
              "poker", "prize", "replica", "seo", "slots", "spam", "torrent", "winner")
SOFT_HITS = 2

#: (verdict, host, path): holds for the host and all its subdomains, where the page's path starts with this one.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_part(url: Column, part: str) -> Column:
    """``host`` (A-Z lower-cased) or ``path`` of a URL; empty for a null URL or one without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", 1 if part == "host" else 2)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == "host" else found


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict); null if none does."""
    fitting = [F.when(((host == site) | host.endswith("." + site)) & path.startswith(start),
                      F.struct(F.lit(len(site + start)).alias("length"), F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, site, start in rules]
    return F.array_max(F.array(*fitting))


def vocabulary_hits(text: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """How many different strict and soft terms a text has, as a struct (strict, soft).

    A term counts only where no letter or digit touches it on either side.
    """
    terms, hard = (*strict, *soft), frozenset(strict)

    @F.pandas_udf("strict int, soft int")
    def count(texts: pd.Series) -> pd.DataFrame:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        rows = []
        for value in texts:
            value = value.lower() if value else ""
            found = {term for end, term in automaton.iter(value)
                     if not value[end + 1: end + 2].isalnum() and (end < len(term) or not value[end - len(term)].isalnum())}
            rows.append((len(found & hard), len(found - hard)))
        return pd.DataFrame(rows, columns=["strict", "soft"])

    return count(text)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, soft_hits: int = SOFT_HITS) -> DataFrame:
    """``(page_id, host, path, rule, verdict, strict_terms, soft_terms)`` for every page.

    The longest fitting rule decides.  Without one, a page is blocked if its
    URL has a strict term or ``soft_hits`` different soft ones.  Pages without a
    URL are allowed.
    """
    parts = pages.select("page_id", "url", url_part(F.col("url"), "host").alias("host"), url_part(F.col("url"), "path").alias("path"))
    judged = (parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("_hits", vocabulary_hits(F.col("url"))))
    bad = (F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_hits)
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce(F.col("_rule.verdict"), F.when(bad, "block").otherwise("allow")).alias("verdict"),
                         F.col("_hits.strict").alias("strict_terms"), F.col("_hits.soft").alias("soft_terms"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page of a corpus folder."""
    return judge_urls(read(spark, folder, "pages"))
