"""Quality rules as weak supervision: every rule votes or abstains, and their accuracies are learned unlabelled.

Each rule looks at one statistic of a text and votes good, bad or not at all.
Expectation-maximisation estimates how often each rule votes either way on good
and on bad documents, from the votes alone, and a document is kept if the
posterior probability that it is good reaches one half.  All of it is built-in
SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read, stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words
_STEPS = 10


def _let(value: Column, body) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of each window.

    Sorted by hash, equal windows are neighbours; sorted by place again, each
    adds the words that the one before did not cover.
    """
    def covered(pairs: Column) -> Column:
        def at(i: Column) -> Column:
            return F.try_element_at(pairs, i)["h"]  # places count from 1, so i is the pair before

        twice = F.filter(pairs, lambda p, i: ((i > 0) & (at(F.greatest(i, F.lit(1))) == p["h"])) | F.coalesce(at(i + 2) == p["h"], F.lit(False)))
        places = F.array_sort(F.transform(twice, lambda p: p["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(places, start, lambda total, i: F.struct(
            i.alias("last"), (total["words"] + F.least(F.lit(WINDOW), i - total["last"])).alias("words")), lambda total: total["words"])

    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(pairs, covered))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of counts for each document; a null text has none of anything."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def count(words: Column) -> Column:
        windows = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
        hashes = F.transform(windows, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.size(F.filter(words, lambda w: w.rlike(r"^\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"))).cast("long").alias("n_capital_words"),
            F.size(F.filter(words, lambda w: w.rlike(r"[\p{Punct}&&[^.]]{2}"))).cast("long").alias("n_marked_words"),
            _let(hashes, _repeated_words).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))
    return docs.select(F.col(id_column).alias("doc_id"), _let(_words(text), count).alias("_w"), symbols.cast("long").alias("n_symbols"),
                       duplicates.cast("long").alias("n_dup_lines")).select("doc_id", "_w.*", "n_symbols", "n_dup_lines")


def votes() -> dict[str, Column]:
    """The rules by name: 1 for good, -1 for bad, 0 where a rule abstains.

    A fault speaks against a text, but its absence says little, so the rules
    that look for one fault never vote good.
    """
    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    enough, never = F.col("n_words") >= 20, F.lit(False)
    distinct, length = F.col("n_distinct") / words, F.col("word_chars") / words
    return {
        "symbols": vote(never, F.col("n_symbols") / chars > 0.05),
        "marks": vote(never, F.col("n_marked_words") / words > 0.1),
        "capitals": vote(never, F.col("n_capital_words") / words > 0.3),
        "repeats": vote(never, F.col("n_repeat_words") / words > 0.3),
        "duplicate_lines": vote(never, (F.col("n_dup_lines") > 2) & (F.col("n_repeat_words") / words > 0.1)),
        "variety": vote(enough & (distinct > 0.35), enough & (F.col("n_words") < 400) & (distinct < 0.25)),
        "word_length": vote(length.between(3, 10), ~length.between(2, 15)),
    }


def fit(voted: DataFrame, rules: list[str], prior: float = 0.8) -> list[float]:
    """What each vote says, as log odds that a document is good, by expectation-maximisation.

    The first number is for every document and comes from ``prior``, the share
    of good ones, which rules that only look for faults cannot tell; then follow
    three for each rule, for its votes bad, none and good.  Only the distinct patterns of votes are
    kept, at most three to the power of the number of rules, so a step costs the
    same for any number of documents.  Rules are taken to be right more often
    than not at the start.
    """
    patterns = stored(voted.groupBy(*rules).agg(F.count("*").alias("n")))
    odds = [math.log(prior / (1 - prior)), *([-4.0, 0.0, 0.5] * len(rules))]
    for _ in range(_STEPS):
        weighed = patterns.withColumn("good", F.col("n") * posterior(odds, rules))
        votes = [(rule, vote) for rule in rules for vote in (-1, 1)]
        row = weighed.agg(F.sum("n"), F.sum("good"), *(F.sum(F.when(F.col(r) == v, F.col(c))) for r, v in votes for c in ("n", "good"))).first()
        total, good, *counts = (x or 0 for x in row)
        if not total:
            break
        odds = odds[:1]
        for k in range(0, len(counts), 4):
            bad_vote, good_vote = (math.log((g + 0.5) / (good + 1.5) / ((n - g + 0.5) / (total - good + 1.5)))
                                   for n, g in (counts[k: k + 2], counts[k + 2: k + 4]))
            odds += [bad_vote, 0.0, good_vote]  # an abstention tells nothing
    return odds


def posterior(odds: list[float], rules: list[str]) -> Column:
    """Probability that a document is good, given its votes."""
    said = F.lit(odds)
    total = sum((F.get(said, F.col(rule) + 3 * k + 2) for k, rule in enumerate(rules)), F.get(said, F.lit(0)))
    return 1 / (1 + F.exp(-total))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics, votes, posterior and verdict for every document.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated windows; they are never kept.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    rules = votes()
    voted = stored(text_statistics(docs).select("*", *(v.alias(name) for name, v in rules.items())))
    model = fit(voted, list(rules))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (voted.withColumn("base_failed", failed).withColumn("quality", posterior(model, list(rules)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", *rules))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a corpus folder."""
    return judge(read(spark, folder, "documents"))
