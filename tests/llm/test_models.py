"""Operators that run Python in their tasks, against plain versions and held-out rows."""

import itertools
import os
import random

import numpy as np
import pytest

from quarry.llm import language_chain, line_quality, metric_tree, piece_encoding, shingle_join, toxicity
from quarry.llm.components import components
from quarry.llm.linear_chain import forward_backward

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_marginals_equal_sums_over_all_labelings():
    draw = np.random.default_rng(0)
    potentials, steps, lengths = draw.random((6, 3)) + 0.1, draw.random((3, 3)) + 0.1, [4, 2]
    marginals, pairs = forward_backward(potentials, np.array(lengths), steps)
    expected, start = np.zeros((6, 3)), 0
    for n in lengths:
        total = 0.0
        for labels in itertools.product(range(3), repeat=n):
            weight = np.prod([potentials[start + i, y] for i, y in enumerate(labels)]) * np.prod(
                [steps[a, b] for a, b in zip(labels, labels[1:])])
            total += weight
            for i, y in enumerate(labels):
                expected[start + i, y] += weight
        expected[start:start + n] /= total
        start += n
    assert np.allclose(marginals, expected) and np.isclose(pairs.sum(), 4)


def test_languages_of_switched_text(spark, odd_documents, no_documents):
    draw = random.Random(0)  # invented words of two made-up languages
    words = {"xx": ["kolo", "kanto", "kolka", "tokko"], "yy": ["semi", "minse", "lesmi", "seele"]}
    rows = [(" ".join(draw.choices(words[lang], k=12)), lang) for lang in ("xx", "yy") for _ in range(40)]
    model = language_chain.train_language_chain(rows)
    switched = spark.createDataFrame([(1, "kolo tokko kanto kolka semi minse")], "doc_id long, text string")
    row = language_chain.predict_languages(switched, model, with_words=True).first()
    assert row.lang_pred == "xx" and row.word_langs == ["xx"] * 4 + ["yy"] * 2
    odd = language_chain.predict_languages(odd_documents, model).collect()
    assert len(odd) == 9 and sum(r.lang_pred == "und" for r in odd) == 4
    assert language_chain.predict_languages(no_documents, model).count() == 0


def test_quality_follows_the_lines(odd_documents, no_documents):
    good = [("A plain line of words that ends well.\nAnd one more of them here.", 1)] * 30
    model = line_quality.train_line_quality(good + [("$$$ %%% ### $$$ %%%\n### $$$ %%% ### %%%", 0)] * 30)
    scored = line_quality.score_quality(odd_documents, model)
    assert scored.columns == [*odd_documents.columns, "_quality"] and all(0 <= r._quality <= 1 for r in scored.collect())
    assert line_quality.score_quality(no_documents, model).count() == 0


def test_swapped_identities_spare_neutral_mentions():
    """Invented sentences: the insults are mild, and one group is over-represented beside them."""
    draw = random.Random(1)
    filler, insults = [f"filler{i}" for i in range(50)], [c * 3 for c in "abcdefghijkl"]
    rows = [(" ".join(["jews", draw.choice(insults), *draw.choices(filler, k=8)]), 1) for _ in range(100)]
    rows += [(" ".join(draw.choices(filler, k=10)), 0) for _ in range(300)]
    neutral = toxicity.word_counts("jews filler1 filler2 filler3")
    plain = toxicity.train_toxicity(rows, penalty=0.0).scorer()(neutral)
    paired = toxicity.train_toxicity(rows, penalty=10.0).scorer()
    assert paired(neutral) < 0.3 < plain and paired(toxicity.word_counts("aaa filler1")) > 0.3


def test_toxicity_of_odd_rows(odd_documents, no_documents):
    model = toxicity.train_toxicity([("bad words", 1)] * 5 + [("good words", 0)] * 20)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_documents, model).collect())
    assert toxicity.score_toxicity(no_documents, toxicity.train_toxicity([])).count() == 0


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="TOKENIZER_DIR names no SentencePiece model")
def test_pieces_equal_the_library():
    import sentencepiece

    whole = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        encoder = piece_encoding.PieceEncoder(file.read())
    assert encoder.separate
    draw = random.Random(2)
    texts = ["", " ", "\n", "a  b ", "\n a", "▁x▁", "\x00", "\r\nq", " \n\n ", "word" * 100]
    texts += ["".join(draw.choices("ab \n▁é。\t'", k=draw.randrange(1, 30))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = whole.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert encoder.decode(ids) == whole.decode(expected)


def test_components_are_those_of_a_plain_search(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 140)]
    label = {x: x for pair in links for x in pair}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: y for x, y in label.items() if any(x in p and p[0] != p[1] for p in links)}


def test_near_duplicates_match_all_pairs(spark, odd_documents, no_documents):
    draw = random.Random(4)
    base = [[f"w{draw.randrange(500)}" for _ in range(80)] for _ in range(6)]
    texts = []
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(draw.randrange(6)):
            words[draw.randrange(80)] = f"new{i}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(76)} for t in texts]
    label = list(range(90))
    for _ in range(90):
        for a, b in itertools.combinations(range(90), 2):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
        if all(label[x] == x for x in label):
            break
    found = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
    odd = shingle_join.one_of_each_group(odd_documents)
    assert odd.columns == odd_documents.columns and odd.where("doc_id = 1").count() == 1
    assert odd.where("doc_id = 5").count() == 2  # two texts under one id
    copies = [(5, "another text under the same id"), (5, "a b c d e f g"), (4, "a b c d e f g"), (None, "h i j k l m"), (None, "h i j k l m")]
    kept = shingle_join.one_of_each_group(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == [(4, "a b c d e f g"), (5, "another text under the same id"), (None, "h i j k l m")]
    assert shingle_join.near_duplicates(no_documents).count() == 0


def test_points_tell_large_sets_apart():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 1 << 32, 40_000, dtype=np.uint32)
    for size in (40, 900, 1100, 20_000):
        a, part, near = codes[:size], codes[size * 3 // 10:][:size], codes[size // 20:][:size - size // 10]
        points = [shingle_join.group_counts(x) for x in (a, part, near)]
        assert shingle_join.most_shared(points[0], points[2]) == len(near)
        assert size * 7 // 10 <= shingle_join.most_shared(points[0], points[1]) < 0.9 * size


def test_tree_search_equals_a_full_scan(spark):
    draw = np.random.default_rng(5)
    vectors = np.concatenate([draw.integers(-900, 900, (1500, 8)), np.full((400, 8), 300)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_tree.largest_products(table, table.where("vec_id % 100 = 0")).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, len(rows), 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, scores[i]) for i in best]


def test_shorter_vectors_end_in_zeros(spark):
    table = spark.createDataFrame([(1, [2, 3]), (2, []), (3, [5, 7, 1])], "vec_id long, vector array<long>")
    found = metric_tree.largest_products(table, table.where("vec_id < 3")).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(1, 1, 3, 31), (1, 2, 2, 0), (2, 1, 1, 0), (2, 2, 3, 0)}
    assert metric_tree.largest_products(table.limit(0), table.limit(0)).count() == 0


def test_a_letter_beside_signs_is_a_letter():
    assert all(language_chain.lines_of_words(text) for text in ("CO²", "H₂O")) and not language_chain.lines_of_words("12 ²")


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (None, [1.0, 1.0])]
    whole = metric_tree.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [r.vec_id for r in whole.collect()] == [1]
    assert metric_tree.largest_products(whole.limit(0), whole.limit(0)).count() == 0


def test_long_runs_of_letters_are_cut_into_words_without_loss():
    run = "".join(chr(0x4E00 + i) for i in range(95))
    (words,) = language_chain.lines_of_words(run)
    assert "".join(words) == run
    assert all(f"={w}" in language_chain.word_features(w) and len(w) <= 40 for w in words)
