"""Token ids of whole texts, each distinct word encoded once per worker.

A word-level tokenizer splits at white space before it merges symbols, so the
ids of a text are the ids of its blank-separated chunks in order. Natural text
repeats its chunks, so a dictionary of chunks replaces most calls to the
library; what it holds always came from the library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

# Entries a worker keeps per tokenizer before it starts over; about 150 bytes each.
CACHE_ENTRIES = 1_000_000

# Chunks of these characters only keep their letters under Unicode normalisation
# and hold no special token, so their words can be looked up one by one.
_PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")

# Byte-level vocabularies write each byte as a letter: printable bytes as themselves, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts with a white-space-splitting tokenizer, chunk by chunk.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False).ids``
    for tokenizers that drop white space and never merge across it.
    """

    def __init__(self, path: str, entries: int = CACHE_ENTRIES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._merges = Tokenizer(self._library.model)  # no normaliser or splitter: takes words ready for merging
        self._entries = entries
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > self._entries:
            self._known = {"": b""}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self._known))
        known = self._known.__getitem__
        return [b"".join(map(known, chunks)) for chunks in split]

    def split_plain(self, chunks: set[str]) -> tuple[dict[str, list[str]], list[str]]:
        """Words of the chunks that can be looked up word by word, and the other chunks."""
        plain, other = {}, []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                plain[chunk] = (chunk.lower(),)
            elif _PLAIN.fullmatch(chunk):
                plain[chunk] = _WORDS.findall(chunk.lower())
            else:
                other.append(chunk)
        return plain, other

    def count_words(self, words: list[str]) -> list[int]:
        """Token counts of single words as ``split_plain`` gives them, or of their beginnings."""
        return np.bincount(self._merge(words).word_ids, minlength=len(words)).tolist() if words else []

    def _learn(self, chunks: set[str]) -> None:
        known = self._known
        plain, other = self.split_plain(chunks)
        words = list(set(chain.from_iterable(plain.values())).difference(known))
        if words:
            known.update(zip(words, self._encode_words(words)))
        for chunk, parts in plain.items():
            known[chunk] = b"".join([known[part] for part in parts])
        for chunk, found in zip(other, self._library.encode_batch(other, add_special_tokens=False)):
            known[chunk] = np.array(found.ids, "<u4").tobytes()

    def _merge(self, words: list[str]):
        ready = [w if w.isascii() else w.encode().decode("latin-1").translate(_BYTE_LETTERS) for w in words]
        return self._merges.encode(ready, is_pretokenized=True, add_special_tokens=False)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Merge many single words in one call and cut the ids at word borders."""
        found = self._merge(words)
        ids = np.array(found.ids, "<u4").tobytes()
        first = np.flatnonzero(np.diff(np.array(found.word_ids), prepend=-1)) * 4
        ends = [*first[1:].tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(first.tolist(), ends)]


@lru_cache(maxsize=4)
def shared_encoder(path: str) -> ChunkEncoder:
    """The encoder this worker process keeps for a tokenizer file."""
    return ChunkEncoder(path)
