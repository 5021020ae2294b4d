"""Token ids of whole texts, one white-space separated chunk at a time.

For a vocabulary that drops white space, the ids of a text are those of its
chunks in order. Most chunks repeat, so their ids are remembered. New chunks in
Latin script are merged by tiktoken, which is several times faster than the
tokenizers library and gives the same ids; all others, and any added token
spelled out in a text, go through the tokenizers library itself.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 700_000
LONGEST_REMEMBERED = 40
END_OF_WORD = "</w>"
BEYOND_LATIN = "ɐ"  # below it, case and composition never join or split characters
# the words that the vocabulary's own splitter finds in a chunk
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_of_symbol() -> dict[str, bytes]:
    """Byte-level vocabularies show printable bytes as themselves and number the
    others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return ({chr(b): bytes([b]) for b in printable}
            | {chr(0x100 + n): bytes([b]) for n, b in enumerate(others)})


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids with a tokenizer file whose ids
    follow the order of its merges."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._plain = Tokenizer.from_file(path)
        of_symbol = _byte_of_symbol()
        added = {t.content for t in self._plain.get_added_tokens_decoder().values()}
        vocabulary = {t: n for t, n in self._plain.get_vocab().items() if t not in added}
        self._beside = [*added, "İ"]  # strings that only the tokenizers library handles
        # a line feed never occurs in a chunk, so it can mark the end of a word
        ranks = {b"".join(of_symbol[c] for c in t.removesuffix(END_OF_WORD))
                 + b"\n" * t.endswith(END_OF_WORD): n for t, n in vocabulary.items()}
        self._merge = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[n for t, n in vocabulary.items() if t.endswith(END_OF_WORD)]] = True
        self._known: dict[str, bytes] = {}

    def _encode_new(self, chunks: list[str]) -> None:
        whole = " ".join(chunks)
        latin = chunks
        if max(whole, default="") >= BEYOND_LATIN or any(a in whole for a in self._beside):
            latin = [c for c in chunks if max(c, default="") < BEYOND_LATIN
                     and not any(a in c for a in self._beside)]
        words = [[c] if c.isalpha() else WORDS.findall(c) for c in map(str.lower, latin)]
        ids = np.array(self._merge("".join([w + "\n" for found in words for w in found])), "<u4")
        word_ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
        cuts = (4 * word_ends[[0, *accumulate(map(len, words))]]).tolist()
        packed = ids.tobytes()
        self._known.update(zip(latin, [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)],
                               strict=True))
        rest = [c for c in chunks if c not in self._known]
        for chunk, found in zip(rest, self._plain.encode_batch_fast(rest, add_special_tokens=False),
                                strict=True):
            self._known[chunk] = np.array(found.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        known = self._known
        new = [c for c in set(chunks) if c not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(chunks))
            self._encode_new(new)
        ids = b"".join(map(known.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del known[chunk]
        return ids


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The encoder for ``path``, kept by a Python worker between tasks."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
