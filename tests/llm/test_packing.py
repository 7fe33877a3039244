"""Packing of token sequences, against a plain best-fit decreasing and the tokenizer library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from quarry.llm.sequence_packing import best_fit, pack, token_pieces
from quarry.llm.word_ids import WordIds

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The room left in every row when each piece in turn looks at all rows."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(capacity)
            fits = [len(rooms) - 1]
        rooms[min(fits, key=rooms.__getitem__)] -= length
    return sorted(rooms)


def test_plan_equals_plain_best_fit_decreasing():
    draw = random.Random(0)
    for _ in range(300):
        capacity = draw.randint(1, 40)
        lengths = draw.choices(range(1, capacity + 1), k=draw.randint(0, 60))
        counts = [(n, lengths.count(n)) for n in set(lengths)]
        used, seen = defaultdict(int), 0
        for n, count in counts:
            runs = sorted(r for r in best_fit(counts, capacity) if r.length == n)
            for run, stop in zip(runs, [r.start for r in runs[1:]] + [count]):
                for i in range(stop - run.start):
                    row, offset = run.row + i // run.each, run.offset + i % run.each * n
                    used[row] += n
                    seen += 1
                    assert offset + n <= capacity
        assert seen == len(lengths)
        assert sorted(capacity - u for u in used.values()) == plain_best_fit(lengths, capacity)


def test_rows_are_filled_without_gaps(spark):
    draw = random.Random(1)
    rows = [(i // 2, draw.choice([1, 5, 5, 5, 30, 64]), None) for i in range(500)] + [(7, 64, "x")] * 3
    pieces = spark.createDataFrame(rows, "name long, length long, note string")
    filled = defaultdict(list)
    for r in pack(pieces, 64).collect():
        filled[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, filled.values())) == 503
    for places in filled.values():
        stop = 0
        for offset, length in sorted(places):
            assert offset == stop
            stop += length
        assert stop <= 64
    assert len(filled) == len(plain_best_fit([r[1] for r in rows], 64))
    assert pack(pieces.limit(0), 64).count() == 0


def test_ids_equal_the_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        words = WordIds(file.read())
    draw = random.Random(2)
    letters = ["a", "B", "'s", "'", "é", "é", " ", "\n", "\t", " ", "\x1c", "Σ", "İ", "1", "23", "!", ",", "字", "한", "ß", "😀", "́", "\r"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 12))) for _ in range(3000)] + ["<|endoftext|> a", "w" * 500]
    for text, ids in zip(texts, words.encode(pa.array(texts))):
        assert ids.tolist() == words.library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_cover_every_text(odd_documents, no_documents):
    rows = token_pieces(odd_documents, TOKENIZER, capacity=1000, with_ids=True).collect()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows)
    long = sorted((r.start, r.length, r.piece) for r in rows if r.doc_id == 6)
    assert [s for s, _, _ in long] == [1000 * p for _, _, p in long] and all(n == 1000 for _, n, _ in long[:-1])
    assert sorted(r.length for r in rows if r.doc_id in (2, 3, 4)) == [1, 1, 1] and sum(r.doc_id == 1 for r in rows) == 2
    assert token_pieces(no_documents, TOKENIZER).count() == 0
