import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.tables import tokenizer_file
from marquee.llm.vector_packing import Limits, Piece, Waiting, pack_examples, pack_pieces

TOKENIZER = "word_bpe_49k.json"


def packed(examples, limits, **options):
    pieces = [Piece(i, 0, n, loss) for i, (n, loss) in enumerate(examples)]
    return list(pack_pieces(Waiting(limits, pieces), **options))


def first_fit(examples, limits):
    """Sequences that placing each example into the first one with room takes."""
    rooms = []
    for n, loss in examples:
        for room in rooms:
            if room[0] >= n and room[1] and room[2] >= loss:
                break
        else:
            rooms.append(room := list(limits))
        room[0], room[1], room[2] = room[0] - n, room[1] - 1, room[2] - loss
    return len(rooms)


def test_whole_examples_keep_all_three_limits():
    draw = random.Random(5)
    examples = [(n := draw.randint(1, 900), draw.randint(0, n)) for _ in range(3000)]
    limits = Limits(2048, 6, 1000)
    sequences = packed(examples, limits, cut=False)
    assert sorted(p.example for s in sequences for p in s) == list(range(3000))
    for s in sequences:
        assert sum(p.length for p in s) <= 2048 and len(s) <= 6 and sum(p.loss for p in s) <= 1000
    needed = max(sum(n for n, _ in examples) / 2048, len(examples) / 6, sum(loss for _, loss in examples) / 1000)
    assert len(sequences) <= 1.1 * needed
    assert len(sequences) < min(first_fit(examples, limits), first_fit(sorted(examples, reverse=True), limits))


def test_the_scarce_kind_of_room_decides():
    # Long prompts with short answers and the reverse: only together they use both tokens and loss tokens.
    examples = [(1500, 100), (500, 500)] * 200
    sequences = packed(examples, Limits(2048, 8, 600), cut=False)
    assert len(sequences) == 200


def test_cut_examples_leave_no_padding_and_no_gap():
    draw = random.Random(6)
    examples = [(n, n) for n in (draw.choice([1, 3, 700, draw.randint(1, 20000)]) for _ in range(2000))]
    sequences = packed(examples, Limits(2048, 16, 2048))
    covered = {}
    for s in sequences:
        total = sum(p.length for p in s)
        assert total == 2048 or total & (total - 1) == 0
        assert len(s) <= 16
        for p in s:
            covered.setdefault(p.example, []).append((p.start, p.length))
    for i, (n, _) in enumerate(examples):
        parts = sorted(covered[i])
        assert [a for a, _ in parts] == [0, *np.cumsum([k for _, k in parts])[:-1]] and sum(k for _, k in parts) == n


def test_loss_tokens_stand_at_the_end_of_cut_examples():
    sequences = packed([(5000, 1000)], Limits(2048, 4, 300))
    assert all(sum(p.loss for p in s) <= 300 for s in sequences)
    assert sum(p.loss for s in sequences for p in s) == 1000


def test_documents_round_trip(spark, odd_docs):
    rows = pack_examples(odd_docs, tokenizer_file(TOKENIZER)).toPandas()
    exact = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for doc_id, text in {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id not in (None, 6)}.items():
        mine = rows[rows.doc_id == doc_id].sort_values("start")
        want = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.concatenate([np.frombuffer(b, "<u4") for b in mine.ids]).tolist() == want
        assert (mine.doc_tokens == len(want)).all()
    copies = rows[rows.doc_id == 6]
    assert copies.length.sum() == 2 * copies.doc_tokens.iloc[0]
    assert rows.doc_id.isna().sum() >= 1
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
    assert pack_examples(odd_docs.limit(0), tokenizer_file(TOKENIZER)).count() == 0


def test_prompts_bear_no_loss(spark):
    # Made-up instruction data.
    examples = spark.createDataFrame([(1, "say hello to the guests", "hello guests"), (2, None, "no prompt"), (3, "no answer", None)],
                                     "doc_id long, question string, answer string")
    rows = pack_examples(examples.coalesce(1), tokenizer_file(TOKENIZER), text_column="answer",
                         prompt_column="question", cut=False).toPandas()
    exact = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    count = {r.doc_id: len(exact.encode(r.answer or "", add_special_tokens=False).ids) + 1 for r in examples.collect()}
    assert dict(zip(rows.doc_id, rows.loss_tokens)) == count
    assert rows.sequence_id.nunique() == 1


def test_a_very_long_text_is_encoded_in_parts(spark):
    text = "some words, repeated; often " * 60000
    rows = pack_examples(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_file(TOKENIZER)).toPandas()
    want = Tokenizer.from_file(tokenizer_file(TOKENIZER)).encode(text, add_special_tokens=False).ids + [1]
    data = b"".join(rows.sort_values("start").ids)
    assert zlib.crc32(data) == zlib.crc32(np.array(want, "<u4").tobytes())
