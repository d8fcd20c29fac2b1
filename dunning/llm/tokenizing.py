"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, about 150 MB; beyond that it starts anew.
REMEMBERED_WORDS = 600_000
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Texts with white space side by side, or of rare kinds, are cut with more care.
_MIXED_SPACE = ["  ", " \n", "\n ", *"\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer splits text before it merges bytes, and a single space
    always begins a new part. The words between single spaces can therefore be
    encoded on their own, with the space in front, and give the same ids as the
    whole text. A special token written in a text becomes that token; such a
    text is encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._after_space: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self._begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # Byte-level vocabularies write a space as this letter.
        self._begins_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.id_type) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word after a space; most are encoded in long rows, which is faster."""
        plain = [w for w in words if w and " " not in w]
        for row in range(0, len(plain), 200):
            part = plain[row : row + 200]
            ids = self._encode([" " + " ".join(part)])[0]
            starts = np.flatnonzero(self._begins_word[ids])
            if len(starts) == len(part):
                raw, size = ids.tobytes(), self.id_type.itemsize
                ends = [*(starts[1:] * size).tolist(), len(raw)]
                self._after_space.update(zip(part, [raw[a:b] for a, b in zip((starts * size).tolist(), ends, strict=True)], strict=True))
        rest = [w for w in words if w not in self._after_space]
        self._after_space.update(zip(rest, [x.tobytes() for x in self._encode([" " + w for w in rest])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``id_type``."""
        if len(self._after_space) > REMEMBERED_WORDS:
            self._after_space.clear()
        known = self._after_space
        split = [
            [t]
            if any(map(t.__contains__, self._special))
            else (_SINGLE_SPACE.split(t) if any(map(t.__contains__, _MIXED_SPACE)) else t.split(" "))
            for t in texts
        ]
        self._learn(list(set().union(*[x[1:] for x in split]).difference(known)))
        heads = self._encode([x[0] for x in split])
        return [head.tobytes() + b"".join(map(known.__getitem__, x[1:])) for head, x in zip(heads, split, strict=True)]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
