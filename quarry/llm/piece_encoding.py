"""SentencePiece ids of whole texts, each distinct word segmented once.

In a model whose pieces never hold a whitespace marker after another
character, no piece crosses from one marked word into the next.  A text's ids
are then the ids of its marked words in order, and a table of the distinct
words replaces most of the segmentation.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import per_batch
from quarry.sources.tables import read_table

MARKER = "▁"
#: A word with the blanks before it, or a line break with what follows it.
CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Each task's table starts anew beyond this many words; longer words are not kept.
MAX_TABLE, MAX_KEPT_CHARS = 400_000, 64


def marked_words(text: str) -> list[str]:
    """The text cut before each blank that follows a word and each line break.

    A word stands without its (first) blank, so ``"b"`` is a word after one
    blank, ``" b"`` after two, and ``"\\nb"`` follows a line break.
    """
    text = text.replace(MARKER, " ")
    if text[0] in " \n" or "  " in text or " \n" in text:
        return [c[1:] if c[0] == " " else c for c in CHUNK.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


def words_are_separate(processor) -> bool:
    """Whether every piece lies within one marked word, and texts are not rewritten."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    probe = "a  b \nａ ﬁ é  x "
    return not any(re.search(f"[^{MARKER}]{MARKER}|.\n|\n.", p) for p in pieces) and (
        processor.decode(processor.encode(probe)) == probe)


class PieceEncoder:
    """Text to ids and back, equal to the library's own ``encode`` and ``decode``."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.separate = words_are_separate(self.processor)
        self.table: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words as little-endian 32-bit numbers.

        The library puts a marker before every text: it stands for a word's
        own blank, and is cut off a line break.
        """
        order = list(words)
        new = {w: array("I", ids[1:] if w[:1] == "\n" else ids).tobytes()
               for w, ids in zip(order, self.processor.encode(order, num_threads=1))}
        if "" in new:
            new[""] = array("I", [self.processor.piece_to_id(MARKER)]).tobytes()
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids, as little-endian 32-bit numbers."""
        if self.separate:
            rows = [marked_words(t) if t else [] for t in texts]
            if len(self.table) > MAX_TABLE:
                self.table = {}
            new = self._learn(set().union(*rows).difference(self.table))
            self.table.update(new)
            bodies = [b"".join(map(self.table.__getitem__, row)) for row in rows]
            for word in new:
                if len(word) > MAX_KEPT_CHARS:
                    del self.table[word]
        else:
            bodies = [array("I", ids).tobytes() for ids in self.processor.encode(texts, num_threads=1)]
        begin, end = (array("I", [i]).tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        return [begin + body + end for body in bodies]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


def encode_documents(documents: DataFrame, model_path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every text.

    With ``with_ids``, also ``ids`` (array of int) and ``decoded``.  A null text
    counts as an empty one.  The model file is read once, on Spark's driver,
    and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if with_ids else ""

    def make():
        encoder = PieceEncoder(model)

        def encode(batch: pa.RecordBatch) -> list:
            ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            decoded = [encoder.decode(x) for x in ids]
            columns = [batch["doc_id"], [len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                       [hashlib.sha256(x.encode()).hexdigest() for x in decoded]]
            return [*columns, [np.frombuffer(x, "<i4") for x in ids], decoded] if with_ids else columns

        return encode

    return per_batch(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), 500, schema, make)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), model_path)
