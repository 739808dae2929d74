"""Name lookups the booking tools make: event by typed name, user by chat id.

The tools find an event with ``name ILIKE '%' || text || '%'`` and take one
row.  Here every distinct typed text is compared once with every distinct
event name.  A substring pattern is a theta join, so instead of testing every
(text, name) pair we generate candidates with an equi-join on character
trigrams: every literal run of three characters in the pattern must occur in a
matching name.  Each text uses its rarest trigram (counted over the event
names), so a common trigram such as "fie" in "Fiesta" does not fan out.  Texts
with no literal run of three characters (or with escapes) are few and are
tested against all names directly; Spark broadcasts that small side when it
fits.  A few names (checked by row count) are simply broadcast and every
distinct text tested against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import contains_needle, like_needle
from marquee.operators.sizing import broadcast_if_small, materialize

# Up to this many distinct names every distinct text is tested against every
# name directly (the names are broadcast); beyond it the trigram index
# keeps the comparisons proportional to the candidates.
DIRECT_MATCH_MAX_EVENTS = 2_000

#: Pairs of a text and a name that one task compares, on average.
PAIRS_PER_TASK = 200_000


def _trigrams(col: Column) -> Column:
    """Distinct 3-character substrings of a string (empty when shorter)."""
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(col) - 2, F.lit(1))),
                        lambda i: F.substring(col, i, 3))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == 3))


def _literal_trigrams(text: Column) -> Column:
    """Trigrams of the literal runs of a LIKE pattern (runs split at % and _)."""
    runs = F.split(F.lower(text), "[%_]")
    per_run = F.transform(runs, lambda r: F.when(F.length(r) >= 3, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(r) - 2, F.lit(1))),
        lambda i: F.substring(r, i, 3))).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(per_run))


def _texts(texts: DataFrame) -> DataFrame:
    """(search_text, needle) per distinct text, computed once."""
    return materialize(texts.select("search_text").filter(F.col("search_text").isNotNull()).distinct()
                       .withColumn("needle", like_needle(F.col("search_text"))))


def _spread(needles: DataFrame, pairs: int) -> DataFrame:
    """Texts over as many tasks as their comparisons need: they are few bytes, but each meets many names."""
    return needles.repartition(pairs // PAIRS_PER_TASK + 1)


def _matching_names(needles: DataFrame, names: DataFrame) -> DataFrame:
    """``names`` (distinct lower-case ``name``, further columns) joined to each ``needle`` they contain."""
    matches = contains_needle(F.col("name"), F.col("needle"))
    small, names = broadcast_if_small(names, DIRECT_MATCH_MAX_EVENTS)
    if small:
        return _spread(needles, needles.count() * names.count()).join(names, matches)

    name_grams = names.withColumn("gram", F.explode(_trigrams(F.col("name"))))
    gram_freq = name_grams.groupBy("gram").agg(F.count("*").alias("freq"))

    t = needles.withColumn("grams", _literal_trigrams(F.col("needle")))
    by_index = (F.size("grams") > 0) & ~F.col("needle").contains("\\")

    # Rarest trigram per text; a trigram absent from every name means no match.
    chosen = materialize(t.filter(by_index).select("needle", F.explode("grams").alias("gram"))
                         .join(gram_freq, "gram", "left")
                         .withColumn("freq", F.coalesce("freq", F.lit(0)))
                         .groupBy("needle")
                         .agg(F.min_by("gram", F.struct("freq", "gram")).alias("gram"), F.min("freq").alias("freq"))
                         .filter(F.col("freq") > 0))
    pairs = chosen.agg(F.sum("freq")).first()[0] or 0
    _, name_grams = broadcast_if_small(name_grams)
    via_index = _spread(chosen.drop("freq"), pairs).join(name_grams, "gram").filter(matches).drop("gram")
    via_scan = t.filter(~by_index).select("needle").join(names, matches)
    return via_index.unionByName(via_scan)


def matching_events(texts: DataFrame, events: DataFrame) -> DataFrame:
    """All (search_text, event_id) pairs where the event name matches the text.

    ``texts`` has a column ``search_text``; nulls are ignored.
    """
    texts = _texts(texts)
    ev = events.select(F.col("id").alias("event_id"), F.lower("name").alias("name")).filter(F.col("name").isNotNull())
    names = materialize(ev.select("name").distinct())
    pairs = _matching_names(texts.select("needle").distinct(), names)
    return pairs.join(ev, "name").join(texts, "needle").select("search_text", "event_id")


def resolve_texts(texts: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct search text: match_count and the lowest matching event id."""
    texts = _texts(texts)
    names = materialize(events.filter(F.col("name").isNotNull()).groupBy(F.lower("name").alias("name"))
                        .agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
    found = (_matching_names(texts.select("needle").distinct(), names).groupBy("needle")
             .agg(F.sum("n").alias("match_count"), F.min("first_id").alias("event_id")))
    return (texts.join(found, "needle", "left")
            .select("search_text", F.coalesce("match_count", F.lit(0)).alias("match_count"), "event_id"))


def resolve_event_column(df: DataFrame, text_col: str, events: DataFrame,
                         out: str = "event_id", created: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: the lowest-id event whose name matches ``df[text_col]``.

    ``created`` -- (event_id, created_ts, created_request_id) of events added
    by requests of the same run -- makes each such event visible only to
    requests after the one that created it; ``df`` then needs ``ts`` and
    ``request_id``.  Their ids follow the stored ones in request order, so when
    the lowest match is not there yet, no other is.
    """
    resolved = resolve_texts(df.select(F.col(text_col).alias("search_text")), events)
    resolved = resolved.select(F.col("search_text").alias("_st"), F.col("event_id").alias(out))
    if created is not None:
        resolved = resolved.join(created.withColumnRenamed("event_id", out), out, "left")
    # A third of all requests can name one event: few texts go to the requests, not the requests to their text.
    _, resolved = broadcast_if_small(materialize(resolved))
    found = df.join(resolved, df[text_col] == resolved["_st"], "left").drop("_st")
    if created is None:
        return found
    return (found.withColumn(out, F.when(visible(), F.col(out)))
            .drop("created_ts", "created_request_id"))


def visible() -> Column:
    """Whether a row's ``created_ts`` and ``created_request_id`` (null: stored before) precede its request."""
    return F.col("created_ts").isNull() | (F.struct(F.col("created_ts"), F.col("created_request_id"))
                                           < F.struct(F.col("ts"), F.col("request_id")))


def user_by_chat(users: DataFrame) -> DataFrame:
    """(telegram_id, user_id) with the lowest user id per chat id."""
    return (users.filter(F.col("telegram_id").isNotNull())
            .groupBy("telegram_id").agg(F.min("id").alias("user_id")))
