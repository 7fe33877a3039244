"""Language of whole texts and of the words in them.

A linear-chain conditional random field labels every word from its affixes,
its letter n-grams and the word itself, with learned transitions between the
languages of neighbouring words.  A document's language is the one with the
most expected letters.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, per_batch, training_sample
from quarry.llm.linear_chain import ChainModel, train
from quarry.sources.tables import read_table

#: Longer runs of letters, as in scripts without blanks, are several words.
LETTERS = re.compile(r"[^\W\d_]{1,40}")
UNDETERMINED = "und"
#: The model is fitted on at most this many labelled documents.
MAX_TRAINING_DOCS = 800


def word_features(word: str) -> list[str]:
    """The word itself, its affixes of three letters, and all trigrams with its ends marked."""
    marked = f"<{word}>"
    return [f"={word}", marked[:4], marked[-4:], *[marked[i:i + 3] for i in range(len(marked) - 2)]]


def lines_of_words(text: str) -> list[list[str]]:
    """The lower-case words of each line that has a letter."""
    lines = (LETTERS.findall(line) for line in text.lower().split("\n"))
    return [words for words in lines if any(c.isalpha() for w in words for c in w)]


def train_language_chain(rows: list[tuple[str, str]], seed: int = 1) -> ChainModel:
    """Learn from (text, language) pairs.

    The texts are in one language each, so code-switched examples are made
    from them: lines of all texts are shuffled, and every other one is joined
    to the next.
    """
    languages = sorted({language for _, language in rows})
    lines = [(words, languages.index(language)) for text, language in rows for words in lines_of_words(text)]
    random.Random(seed).shuffle(lines)
    chains, targets, i = [], [], 0
    while i < len(lines):
        joined = lines[i:i + 1 + len(chains) % 2]
        chains.append([w for words, _ in joined for w in words])
        targets.append([label for words, label in joined for _ in words])
        i += len(joined)
    return train(chains, targets, languages, word_features, rounds=20)


def predict_languages(documents: DataFrame, model: ChainModel, with_words: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of letters).

    With ``with_words``, also ``word_langs``: the words' most likely languages
    in order.  A text that is null or has no letter is ``und`` with score 0.
    """
    schema = "doc_id long, lang_pred string, score double" + (", word_langs array<string>" if with_words else "")

    def make():
        chain = ChainModel(model.labels, model.features, model.index, model.weights, model.transitions)
        labels = np.array([*chain.labels, UNDETERMINED], object)

        def predict(batch: pa.RecordBatch) -> list:
            texts = [lines_of_words(t or "") for t in batch["text"].to_pylist()]
            lines = [line for text in texts for line in text]
            doc = np.repeat(np.arange(len(texts)), [sum(map(len, text)) for text in texts])
            marginals = chain.marginals(lines) if lines else np.zeros((0, len(chain.labels)))
            sizes = np.fromiter((len(w) for line in lines for w in line), float, len(doc))
            letters = np.stack([np.bincount(doc, marginals[:, j] * sizes, len(texts))
                                for j in range(len(chain.labels))], 1) if chain.labels else np.zeros((len(texts), 1))
            total = letters.sum(1)
            best = np.where(total > 0, letters.argmax(1), len(chain.labels))
            score = np.minimum(letters.max(1) / np.maximum(total, 1e-9), 1.0)
            columns = [batch["doc_id"], labels[best].tolist(), score]
            if with_words:
                of_words = labels[marginals.argmax(1)] if len(doc) else labels[:0]
                ends = np.cumsum(np.bincount(doc, minlength=len(texts)))[:-1]
                columns.append([x.tolist() for x in np.split(of_words, ends)])
            return columns

        return predict

    return per_batch(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), 500, schema, make)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_language_chain(training_sample(documents, documents, "lang", MAX_TRAINING_DOCS))
    return predict_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                      "lang_pred", "score")
