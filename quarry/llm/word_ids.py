"""Token ids of whole texts, each distinct word looked up in the vocabulary once.

A tokenizer that lower-cases words and drops the white space between them gives
a text the ids of its words in order, so a table of the words seen replaces most
of the work.  Texts of any other tokenizer go through the library whole.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Characters on which this module's way to lower-case and cut words was compared with the
#: library's, one by one.  Texts with others go to the library.
NOT_COMPARED = r"[^\x{00}-\x{12f}\x{131}-\x{557}\x{590}-\x{88e}\x{2010}-\x{206f}\x{20a0}-\x{a7ca}\x{ac00}-\x{d7a3}\x{f900}-\x{ffff}\x{1f000}-\x{1faff}]"
#: The table starts anew beyond this many words; longer words are not kept.
MAX_TABLE, MAX_KEPT_CHARS = 1_000_000, 64
LOWER_CASED = ["NFC", "Replace", "Lowercase"]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def word_pattern(config: dict) -> str | None:
    """What a word is in a tokenizer that lower-cases texts, drops white space and marks
    the end of each word in its vocabulary; None for one that works otherwise."""
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    cuts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    lower_cased = [s["type"] for s in steps] == LOWER_CASED and steps[1]["pattern"] == {"Regex": r"\s+"}
    whole_words = [c["type"] for c in cuts] == ["Split", "ByteLevel"] and cuts[0]["invert"] and cuts[0]["behavior"] == "Removed"
    marked = config["model"].get("end_of_word_suffix") and not config.get("post_processor")
    return cuts[0]["pattern"].get("Regex") if lower_cased and whole_words and marked else None


class WordIds:
    """Texts to ids, equal to the library's ``encode`` without special tokens around the text."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        config = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        pattern = word_pattern(config)
        self.word = regex.compile(pattern) if pattern else None
        if pattern:
            special = [regex.escape(t["content"]) for t in config["added_tokens"]]
            self.odd = "|".join([NOT_COMPARED, *special])
            self.letters = byte_letters() | {32: " "}
            self.bare = Tokenizer(self.library.model)
            self.bare.pre_tokenizer = WhitespaceSplit()
            vocabulary = self.library.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(config["model"]["end_of_word_suffix"])]] = True
        self.table: dict[str, bytes] = {}

    def _whole(self, texts: pa.Array) -> list[np.ndarray]:
        found = self.library.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _learn(self, runs: list[str]) -> None:
        """Ids of lower-case runs of characters without white space.

        All their words are found in one call, and the ids cut after each piece that ends a word.
        """
        normal = ((r, unicodedata.normalize("NFC", r)) for r in runs)
        parts = {r: self.word.findall(n) for r, n in normal if not (r == n and r.isalpha())}
        words = list(set().union((r for r in runs if r not in parts), *parts.values()).difference(self.table))
        if words:
            letters = " ".join(words).encode().decode("latin-1").translate(self.letters)
            ids = np.array(self.bare.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
            stops = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.table.update(zip(words, (data[a:b] for a, b in zip([0, *stops], stops))))
        self.table.update((r, b"".join(map(self.table.__getitem__, p))) for r, p in parts.items())

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        # A letter and a sign that follows it, other than ' or an accent, never share a word,
        # so a blank between them changes nothing.
        lower = pc.replace_substring_regex(pc.utf8_lower(texts), r"(\pL)([^\s\pL\pM'])", r"\1 \2")
        rows = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        coded = rows.flatten().dictionary_encode()
        runs = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.table) > MAX_TABLE:
            self.table = {}
        new = [r for r in runs if r not in self.table]
        self._learn(new)
        ids = list(map(self.table.__getitem__, runs))
        for run in new:
            if len(run) > MAX_KEPT_CHARS:
                del self.table[run]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        per_run = pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), np.frombuffer(b"".join(ids), "<u4"))
        stops = np.append(0, sizes[coded.indices.to_numpy()].cumsum())[rows.offsets.to_numpy()]
        flat = per_run.take(coded.indices).flatten().to_numpy()
        return [flat[a:b] for a, b in zip(stops, stops[1:])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if self.word is None:
            return self._whole(texts)
        odd = pc.match_substring_regex(texts, self.odd)
        plain, others = iter(self._by_words(texts.filter(pc.invert(odd)))), iter(self._whole(texts.filter(odd)))
        return [next(others) if o else next(plain) for o in odd.to_pylist()]
