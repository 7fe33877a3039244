"""Document quality from its lines.

A linear-chain conditional random field labels every line good or bad from
its own measures and those of the lines beside it.  A document's quality is
the mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, per_batch, training_sample
from quarry.llm.linear_chain import ChainModel, train
from quarry.sources.tables import read_table

#: The model is fitted on at most this many labelled documents.
MAX_TRAINING_DOCS = 4000
GOOD_FROM = 0.7
MEASURES = ("words", "word_length", "distinct", "symbols", "digits", "capitals", "closed", "seen")
_NOT_SYMBOLS = {ord(c): None for c in string.ascii_letters + string.digits + " \t\r.,;:'\"()-"}


def _level(share: float) -> int:
    """Shares in tenths, with finer steps near 0."""
    return int(share * 10) + 2 if share >= 0.1 else int(share > 0.02)


def line_measures(line: str, seen: bool) -> tuple:
    """A few coarse measures of a line, in the order of ``MEASURES``."""
    words, size = line.split(), max(len(line), 1)
    n = len(words)
    plain = line.encode("ascii", "ignore").decode()
    return (
        min(n.bit_length(), 8), min(size // max(n, 1), 16), _level(len(set(words)) / max(n, 1)),
        _level(len(plain.translate(_NOT_SYMBOLS)) / size), _level(sum(map(line.count, string.digits)) / size),
        line.isupper(), line.rstrip()[-1:] in tuple(".!?:;"), seen,
    )


def document_lines(text: str) -> tuple[list[tuple], list[int]]:
    """For each line with a word: the measures of the line before, itself and
    the line after; and the lines' lengths.  An empty text is one empty line."""
    lines = [x for x in text.split("\n") if x.strip()] or [""]
    earlier: set[str] = set()
    measures = []
    for line in lines:
        measures.append(line_measures(line, line in earlier))
        earlier.add(line)
    around = list(zip([None, *measures[:-1]], measures, [*measures[1:], None]))
    return around, [max(len(x), 1) for x in lines]


def line_features(around: tuple) -> list[str]:
    """Feature names of a line's own measures and its neighbours'."""
    out = ["any"]
    for place, measures in zip(("before", "own", "after"), around):
        out += [f"{place} none"] if measures is None else [
            f"{place} {name} {value}" for name, value in zip(MEASURES, measures)]
    return out


def train_line_quality(rows: list[tuple[str, int]]) -> ChainModel:
    """Learn from (text, 0 or 1) pairs; each line is taught its document's label."""
    chains = [document_lines(text)[0] for text, _ in rows]
    return train(chains, [[int(label)] * len(c) for c, (_, label) in zip(chains, rows)], [0, 1], line_features)


def score_quality(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Every row of ``documents`` with ``_quality`` (0 to 1) added.

    A null text counts as an empty one.  Other columns pass through untouched.
    """
    def make():
        chain = ChainModel(model.labels, model.features, model.index, model.weights, model.transitions)

        def score(batch: pa.RecordBatch) -> list:
            lines, sizes = zip(*(document_lines(t or "") for t in batch["text"].to_pylist()))
            good = chain.marginals(list(lines))[:, 1]
            doc = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
            weight = np.concatenate([np.array(x, float) for x in sizes])
            quality = np.bincount(doc, good * weight, len(lines)) / np.bincount(doc, weight, len(lines))
            return [*batch.columns, np.clip(quality, 0.0, 1.0)]

        return score

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return per_batch(documents, 500, f"{fields}, _quality double", make)


def fitted_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> ChainModel:
    """A model of ``labels.quality`` from documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels")
    return train_line_quality(training_sample(documents, labels, "quality", MAX_TRAINING_DOCS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, fitted_model(spark, tables_dir, documents))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_quality").alias("score"),
                         (F.col("_quality") >= GOOD_FROM).cast("int").alias("predicted"))
