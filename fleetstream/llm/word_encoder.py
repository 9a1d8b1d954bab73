"""Token ids of whole texts from tokenizers that split at white space and mark the ends of words."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np

#: Texts in lower case A-Z; everything else as it is.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CACHED_CHUNKS = 1_200_000
#: Punctuation that may stand around a word. Apostrophes begin endings such as 's, and the marks <, | and > stand in
#: special tokens, so chunks with these are encoded as they are.
MARKS = bytes(k for k in range(33, 127) if not chr(k).isalnum() and chr(k) not in "'<|>")
#: Latin letters beyond ASCII among others, in UTF-8.
LATIN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


class WordEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library that drops white space, ignores case and ends
    each word with ``</w>``.

    Such a tokenizer treats what stands between spaces independently, so each distinct chunk is encoded once and
    remembered, and of words with punctuation around them only the word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def learn(self, chunks: set[bytes]) -> None:
        """Encode chunks and remember their ids. Words go into one text, which takes half the time."""
        marked, words, others = {}, set(), set()
        for chunk in chunks:
            word = chunk.strip(MARKS)
            if not (word.isalpha() or LATIN.fullmatch(word)):
                others.add(chunk)
                continue
            if word not in self.known:
                words.add(word)
            if word != chunk:
                before, _, after = chunk.partition(word)
                marked[chunk] = before, word, after
                others |= {before, after}
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        held, first = ids.tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), strict=True):
            self.known[word] = held[first:end]
            first = end
        texts = [chunk.decode("utf-8", "replace") for chunk in others]
        for chunk, found in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        for chunk, parts in marked.items():
            self.known[chunk] = b"".join([self.known[part] for part in parts])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [(text if b"<|" in text else text.translate(LOWER)).split() for text in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = {chunk for words in chunks for chunk in words if chunk not in self.known}
        if new:
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in chunks]


@cache
def shared_word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)
