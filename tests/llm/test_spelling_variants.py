import random
from collections import Counter

from marquee.llm.spelling_variants import near_pairs, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    for i in range(len(b)):
        if a[:i] == b[:i] and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:]):
            return True
    return False


def variants(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return rows


def words(spark, counts):
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "word string, n long")


def test_variants_equal_brute_force(spark):
    draw = random.Random(4)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(25)]
    counts = Counter()
    for stem in stems:
        for _ in range(12):
            at, letter = draw.randrange(len(stem)), draw.choice(["", "a", "ß", "bb"])
            counts[stem[:at] + letter + stem[at + 1:]] += draw.choice([1, 2, 30, 400])
    got = spelling_variants(words(spark, counts)).collect()
    want = variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefgh": 5000, "abcdefg": 400, "abcdefx": 30, "abcdeyx": 2}
    roots = {r.word: r.root for r in spelling_variants(words(spark, counts)).collect()}
    assert set(roots.values()) == {"abcdefgh"}


def test_long_and_alike_words(spark):
    """Very long words, and more words that differ in one place than a batch holds."""
    long = "xyz" * 3000
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    found = [("word" + c + "word", 1) for c in letters] + [(long, 2), (long + "!", 3), (long[1:], 1), (long[::-1], 1)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = near_pairs(spark.createDataFrame(found, "word string, n long")).groupBy("word").count().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    near = {r["word"]: r["count"] for r in got}
    assert all(near["word" + c + "word"] == 299 for c in letters)
    assert near[long] == 2 and long[::-1] not in near


def test_odd_words(spark):
    rows = spark.createDataFrame([(None, 1), ("", 1), ("short", 1), ("missing", 1), ("missing", 1)], "word string, form int")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("missing", None, "missing", 2, 0, None)]
    assert spelling_variants(rows.limit(0)).count() == 0
