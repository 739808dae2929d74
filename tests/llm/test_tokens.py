import os
import random
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.packing import pack, pack_documents, token_pieces
from marquee.llm.piece_scan import Pieces, compose, cut, decode, encode_documents
from marquee.llm.tables import tokenizer_file
from marquee.llm.token_trees import apply_edits, count_text, edit_text, load_encoding, token_count, token_trees
from marquee.llm.word_tokens import WordTokenizer

LETTERS = "abcXYZ ΣΩςéÉİıßﬁ½9٣中🙂'sreved   \t\n\r\x85.,!$%<|>_-"


def random_texts(count, length, letters=LETTERS, seed=0):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, length))) for _ in range(count)]


def test_word_ids_equal_the_tokenizers():
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*random_texts(2000, 30), "a\0b", "x <|endoftext|>y", "don't 'Tis &'s", None, ""]
    ids, offsets = WordTokenizer(path).encode_batch(pa.array(texts))
    exact = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        exact.encode(t or "", add_special_tokens=False).ids for t in texts]


def best_fit_decreasing(lengths, capacity=4096):
    """Sequences that placing one document after another takes, the longest first."""
    gaps, opened = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect_left(gaps, n)
        opened += at == len(gaps)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - n)
    return opened


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(1)
    lengths = [draw.choice([700, 700, draw.randint(1, 4096)]) for _ in range(3000)]  # one length holds most rows
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(pieces).toPandas()
    assert sorted(packed.doc_id) == list(range(3000))
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
        assert s.length.sum() <= 4096
    assert packed.sequence_id.nunique() <= 1.01 * best_fit_decreasing(lengths)


def test_packing_of_odd_documents(spark, odd_docs):
    packed = pack_documents(odd_docs).toPandas()
    assert len(packed[packed.doc_id == 6]) == 2
    assert packed[packed.doc_id == 2].length.tolist() == [1]
    long = packed[packed.doc_id == 5].sort_values("piece")
    assert (long.length[:-1] == 4096).all() and long.start.tolist() == [4096 * k for k in range(len(long))]
    assert pack_documents(odd_docs.limit(0)).count() == 0
    assert token_pieces(odd_docs, tokenizer_file("word_bpe_49k.json")).count() == len(packed)


def test_edited_trees_count_like_a_fresh_encoding():
    encoding = load_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    draw = random.Random(2)
    for text in random_texts(30, 6000, seed=3):
        tree = count_text(text, encoding)
        for new in random_texts(12, draw.choice([3, 3000]), seed=draw.random()):
            text, tree, encoded = edit_text(text, tree, draw.randint(0, len(text)), draw.choice([0, 1, 50, 4000]), new, encoding)
            assert tree.tokens == len(encoding.encode_ordinary(text))
            assert tree.sums[1, 0] == len(text)
    text = "some words here " * 5000
    assert edit_text(text, count_text(text, encoding), 40000, 5, "new", encoding)[2] < 5000


def test_edits_of_documents(spark, odd_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    edits = F.array(F.struct(F.lit(2).alias("start"), F.lit(3).alias("length"), F.lit("new ").alias("replacement")), F.lit(None))
    rows = odd_docs.select("doc_id", "text", edits.alias("edits")).withColumn("tree", token_trees(F.col("text"), ranks))
    encoding = load_encoding(ranks)
    for row in apply_edits(rows, ranks).select("text", token_count(F.col("tree")).alias("n")).collect():
        assert row.n == len(encoding.encode_ordinary(row.text))


def test_parts_of_giant_texts_encode_like_the_whole(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    syllables = ["th", "er", "on", "an", "re", "in", "é", "中", "🙂", "The", "12", "\n", ".", "▁"]
    texts = [t for spaces in (0, 1, 12) for t in random_texts(15, 400, syllables + [" "] * spaces, seed=spaces)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_documents(docs, model, part=90)
    pieces = Pieces(model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: pieces.encode(t) for i, t in enumerate(texts)}
    back = {r.doc_id: r.t for r in encoded.select("doc_id", decode(F.col("ids"), model).alias("t")).collect()}
    assert back == {i: t.replace("▁", " ") for i, t in enumerate(texts)}


def test_giant_rows_with_one_id_stay_apart(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    spaced, solid, other = "the other one " * 30, "thereonanre" * 30, "ontheinre" * 30
    rows = [(1, spaced), (1, spaced), (2, solid), (2, solid), (2, other), (None, solid), (None, other)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model, part=90)
    pieces = Pieces(model)
    assert sorted((r.doc_id or 0, r.ids) for r in encoded.collect()) == sorted((i or 0, pieces.encode(t)) for i, t in rows)


def test_transfer_matrices_may_be_grouped_in_any_way():
    draw = np.random.default_rng(0)
    a, b, c = (np.where(draw.random(s) < 0.4, 0.0, -np.inf) for s in ((3, 5), (5, 4), (4, 6)))
    assert (compose(compose(a, b), c) == compose(a, compose(b, c))).all()
    assert "".join(part[1] for part in cut("a b  c", 2)) == "▁a▁b▁▁c"


def test_encoding_of_odd_documents(spark, odd_docs):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(odd_docs, model)
    assert encoded.count() == odd_docs.count()
    assert encoded.filter("doc_id in (2, 3)").select(F.max(F.size("ids"))).first()[0] == 0
    assert encode_documents(odd_docs.limit(0), model).count() == 0


@pytest.fixture(autouse=True)
def tokenizers_present():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
