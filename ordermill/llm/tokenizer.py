"""Byte-level BPE with the tokenizers library, encoding each distinct word of a worker once.

In a byte-level BPE that splits on its standard pattern, a space after a
non-space character always starts a new piece, and pieces are encoded on their
own. So a text's ids are those of its space-separated words in a row, and words
recur far more often than they are new.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Words kept per worker (about 200 MB); beyond that the memory of words starts anew.
WORDS = 1_000_000
# How the vocabulary of a byte-level BPE writes a space.
_SPACE = "Ġ"
_BOUNDARY = re.compile(r"(?<=\S)(?= )")
_AFTER_SPACE = re.compile(r" (?<=\s )")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes whole texts to int32 arrays; equal to the library's own ``encode`` of each text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = (isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                        and self.tokenizer.normalizer is None and not self.tokenizer.pre_tokenizer.add_prefix_space)
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, each after a space.

        Words without a space and without white space at the end are encoded as one
        text; tokens that begin with a space then tell where each word starts.
        """
        odd = [word for word in words if " " in word or not word[-1:].strip()]
        self.words.update(zip(odd, self._encode([" " + word for word in odd]), strict=True))
        plain = list(set(words).difference(odd)) if odd else words
        if plain:
            (joined,) = self._encode([" " + " ".join(plain)])
            starts = np.flatnonzero(self.after_space[np.frombuffer(joined, np.int32)]) * 4
            ends = [*starts[1:].tolist(), len(joined)]
            self.words.update(zip(plain, map(joined.__getitem__, map(slice, starts.tolist(), ends)), strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return [np.frombuffer(e, np.int32) for e in self._encode(texts)]
        out = []
        for k in range(0, len(texts), 64):
            parts = []
            for text in texts[k:k + 64]:
                if _AFTER_SPACE.search(text):
                    head, *rest = _BOUNDARY.split(text)
                    parts.append((head, [piece[1:] for piece in rest]))
                else:
                    head, *rest = text.split(" ")
                    parts.append((head, rest))
            if len(self.words) > WORDS:
                self.words.clear()
            known = self.words
            self._learn(list(set().union(*(rest for _, rest in parts)).difference(known)))
            heads = self._encode([head for head, _ in parts])
            out.extend(np.frombuffer(b"".join([start, *map(known.__getitem__, rest)]), np.int32)
                       for start, (_, rest) in zip(heads, parts, strict=True))
        return out


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
