"""Token ids of whole texts with a tokenizer file, on the executors.

Texts repeat their words, and merging a word's characters into tokens is the slow part.
For a tokenizer that drops white space, a text's ids are those of its words in order. So
the words of many texts are numbered at once, each different word is encoded once and
remembered, and the texts' ids are put together from these. Other tokenizers encode each
text as a whole.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KEPT_WORDS = 600_000  # words that a worker remembers, about 80 MB
TOGETHER = 50  # words that are encoded in one go, which is faster than one by one
MARK = "|"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without special tokens."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {"": b""}
        probe = ["Some", "words,", "apart."]
        self.by_word = self._ids([" ".join(probe), " \n".join(probe)]) == [b"".join(self._ids(["Some", "words", ",", "apart", "."]))] * 2
        self.mark = self._ids([MARK])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> dict[str, bytes]:
        """Each word's ids. Many are encoded as one text, with a mark between them that no word holds."""
        alone = words if len(self.mark) != 4 else [w for w in words if MARK in w]
        found = dict(zip(alone, self._ids(alone)))
        rest = [w for w in words if w not in found]
        for at, ids in zip(range(0, len(rest), TOGETHER), self._ids([f" {MARK} ".join(rest[i : i + TOGETHER]) for i in range(0, len(rest), TOGETHER)])):
            cuts = [0, *(4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark, "<u4")) + 4).tolist(), len(ids) + 4]
            found.update((w, ids[a : b - 4]) for w, a, b in zip(rest[at : at + TOGETHER], cuts, cuts[1:]))
        return found

    def _remembered(self, words: list[str]) -> list[bytes]:
        """The ids of different words. The first ``KEPT_WORDS`` are encoded once, the others each time they come."""
        new = self._word_ids([w for w in words if w not in self.known])
        if len(self.known) < KEPT_WORDS:
            self.known.update(new)
            return list(map(self.known.__getitem__, words))
        return [self.known[w] if w in self.known else new[w] for w in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text counts as an empty one."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._ids(texts.to_pylist())
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        stems, marks = without_marks(numbered.dictionary)
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids = self._remembered(parts.dictionary.to_pylist())
        sizes = np.array(list(map(len, ids)), np.int32) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        part = parts.indices.to_numpy().reshape(2, -1).T[numbered.indices.to_numpy()].ravel()  # stem and marks of each word in turn
        size = sizes[part]
        ends = np.cumsum(size)
        places = np.repeat((starts[part] + size - ends).astype(np.int32), size)
        places += np.arange(len(places), dtype=np.int32)
        tokens = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = 4 * np.append(0, ends)[np.append(0, 2 * np.cumsum(pc.list_value_length(words).to_numpy()))]
        return [tokens[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def without_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words of letters without the ASCII marks after them, and these marks; they never share a token. Other words stay whole."""
    stems = pc.utf8_rtrim(words, string.punctuation)
    apart = pc.and_(pc.utf8_is_alpha(stems), pc.not_equal(stems, words))
    marks = pc.replace_substring_regex(words, r"^[^!-/:-@\[-`{-~]+", "")
    return pc.if_else(apart, stems, words), pc.if_else(apart, marks, "")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content; kept between tasks."""
    return TextEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, which travels to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()
