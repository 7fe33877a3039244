"""The Merkle manifest, against a tree built level by level."""

import hashlib
import random
import zlib

import pytest

from quarry.llm import merkle_manifest


def joined(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            siblings[i] += [d for j, d in enumerate(level[run:run + 3], run) if j != place]
            at[i] = place // 3
        level = [joined(level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], siblings


def plain_manifest(documents):
    def leaf(row, text):
        values = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    groups = {}
    for row in documents:
        groups.setdefault(row.source, []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees, rows = [], []
    for source in order:
        members = sorted(groups[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((members, *plain_tree([leaf(r, r.text) for r in members])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    for (members, subroot, siblings), upper in zip(trees, above):
        for row, below in zip(members, siblings):
            tampered = row.text and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in row.text
            rows.append((row.doc_id, leaf(row, row.text), subroot, root, joined(below + upper), not tampered))
    return rows


@pytest.mark.parametrize("block_levels", [1, 8])
def test_manifest_equals_a_plain_tree(spark, odd_documents, no_documents, scratch_dir, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle_manifest, "SPAN", 3**block_levels)
    draw = random.Random(0)  # invented rows; one source holds most of them
    rows = [(100 + i, draw.choice(["a\nb", "é\n", "plain", None]), draw.choice(["en", None]), draw.choice(["hot"] * 8 + ["", "Z", "é", "😀", "｡"]), i)
            for i in range(150)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    found = merkle_manifest.document_manifest(spark, scratch_dir).collect()
    key = repr
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found], key=key) == sorted(
        plain_manifest(documents.collect()), key=key)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_table_without_rows_has_no_manifest(spark, no_documents, scratch_dir):
    no_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    assert merkle_manifest.document_manifest(spark, scratch_dir).count() == 0
