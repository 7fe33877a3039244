"""Operators that are plain DataFrame plans: url rules, host rules, source mixes, line dedup."""

import random
import re
from collections import Counter
from quarry.llm import host_rules, source_mix, url_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_longest_rule_decides_a_url(spark):
    urls = {
        "http://Shop.Example.com/en/1": ("block", "example.com/en/"), "https://www.example.com/en/": ("allow", "www.example.com/en/"),
        "http://x.net/es/a?b": ("block", "net/es/"), "http://x.net/esp/": ("allow", None), "http://com/": ("allow", "com/"),
        "http://notexample.com/en/": ("allow", "com/"), "http://a.com?x=/": ("allow", None), "a.com/en/": ("allow", None),
        "": ("allow", None), None: ("allow", None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame([*url_filters.RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.verdict, r.rule) for r in url_filters.judge_urls(pages, rules, keep=["page_id"]).collect()}
    assert found == dict(enumerate(urls.values()))


def test_rules_may_end_inside_a_folder_name(spark):
    pages = spark.createDataFrame([("http://a.b/private-1/x",), ("http://a.b/public",)] * 2, "url string")
    rules = spark.createDataFrame([("b", "/priv", "block"), ("b", "/priv", "allow")], "host string, path string, verdict string")
    assert Counter(r.verdict for r in url_filters.judge_urls(pages, rules).collect()) == {"block": 2, "allow": 2}


def test_measures_match_a_plain_count(spark, odd_documents):
    extra = spark.createDataFrame([(9, "a b c a b c d\nx\nx\n \n|x a b c", None, None, 0)], odd_documents.schema)
    documents = odd_documents.unionByName(extra)
    for row in host_rules.measure(documents, ["doc_id", "text"]).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


def test_a_bad_host_takes_its_good_documents_along(spark):
    good, junk = " ".join(f"w{i}" for i in range(60)), "junk " * 60
    rows = [(i, good, f"h{i % 5}") for i in range(50)] + [(100 + i, junk, "bad") for i in range(30)] + [
        (200, good, "bad"), (201, good, None), (202, junk, "tiny")]
    kept = {r.doc_id: r.kept for r in host_rules.apply_host_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(50)) and not kept[200] and kept[201] and not kept[202]


def test_junk_on_good_hosts_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = {"symbols": good + " #|$" * 10, "lines": "\n".join([good] + ["x"] * 9), "long": " ".join(f"{i}" * 30 for i in range(10, 70))}
    rows = [(i, good, f"h{i % 5}") for i in range(100)]
    rows += [(200 + i, text, host) for i, (text, host) in enumerate((t, h) for t in texts.values() for h in ("h0", "h3", None))]
    judged = host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.host_failed or r.base_failed for r in judged)
    assert all(r.kept == (r.doc_id < 200) for r in judged)


def test_host_rules_take_an_empty_table(no_documents):
    assert host_rules.apply_host_rules(no_documents).count() == 0


def test_mix_meets_capped_targets(spark):
    rows = [(i, "x " * n, s, 0) for i, (n, s) in enumerate([(10, "a")] + [(7, "b")] * 60 + [(500, None)] * 3)]
    sizes = source_mix.document_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"))
    mixed = source_mix.mix_amounts(sizes, source_mix.plan_mix(sizes)).collect()
    taken, total = Counter(), sum(r["size"] for r in mixed)
    for r in mixed:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"]
    targets = {r.source: r.target for r in mixed}
    assert targets["a"] == 30 and targets["b"] <= 3 * 420 and abs(sum(targets.values()) - total) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_mixed_documents_hold_the_words_that_were_planned(odd_documents, no_documents):
    sizes = source_mix.document_sizes(odd_documents)
    planned = sum(r.taken for r in source_mix.mix_amounts(sizes, source_mix.plan_mix(sizes)).collect())
    mixed = source_mix.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == planned
    assert source_mix.mix_documents(no_documents).count() == 0
