import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from marquee.llm.components import smallest_reachable
from marquee.llm.fingerprints import fingerprint, likeness, within_radius
from marquee.llm.near_fingerprints import near_links
from marquee.llm.simhash_dedup import near_duplicates, one_of_each, text_fingerprint


def components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def clustered_fingerprints(count, seed):
    """Numbers in a few dense clouds, as near copies of one text give."""
    draw = random.Random(seed)
    centres = [draw.getrandbits(64) for _ in range(4)]
    found = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(count)}
    return sorted(signed(x) for x in found)


def test_links_join_all_close_fingerprints(spark):
    numbers = clustered_fingerprints(300, 5)
    close = [(a, b) for a, b in combinations(numbers, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    frame = spark.createDataFrame([(x,) for x in numbers], "fp long")
    for crowd in (256, 8):  # the second makes every cloud a crowd
        links = [tuple(r) for r in near_links(frame, crowd=crowd).collect()]
        assert components(numbers, links) == components(numbers, close)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299)]
    got = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    ids = {i for e in edges if e[0] != e[1] for i in e}
    assert got == components(ids, edges)


def test_fingerprint_bits_follow_the_majority_of_shingles():
    text = "One two THREE four\tfive\n six"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    assert text_fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert text_fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_near_duplicates_of_odd_documents(spark, odd_docs):
    found = {(r.doc_id, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert {(1, 1), (6, 1), (2, 2), (3, 2), (4, 2), (None, None)} <= found
    kept = one_of_each(odd_docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 8, 9]
    assert kept.columns == odd_docs.columns
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_likeness_tells_shared_text_from_other_text(spark):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(300)) for _ in range(20)]
    rows = [(a, a[: len(a) // 2] + b[: len(b) // 2], b) for a, b in zip(texts, texts[1:])]
    prints = spark.createDataFrame(rows, "a string, half string, other string").select(
        *(fingerprint(c).alias(c) for c in ("a", "half", "other")))
    likes = prints.select(likeness(F.col("a"), F.col("half")).alias("half"), likeness(F.col("a"), F.col("other")).alias("other"),
                          likeness(F.col("a"), F.col("a")).alias("same")).toPandas()
    assert likes.same.min() == 1
    assert likes.half.min() > likes.other.max()


def test_radius_search_finds_every_near_fingerprint(spark):
    draw = random.Random(6)
    centre = draw.getrandbits(256)
    index = [f"{centre ^ sum(1 << b for b in draw.sample(range(256), n % 12)):064x}" for n in range(60)] + [None]
    frame = spark.createDataFrame([(x,) for x in index], "fingerprint string")
    got = {(r.match, r.bits) for r in within_radius(frame.limit(1), frame).collect()}
    first = int(index[0], 16)
    assert got == {(x, n) for x in index[:-1] if (n := (first ^ int(x, 16)).bit_count()) <= 7}
