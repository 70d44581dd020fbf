"""Token ids of texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os
import zlib

import numpy as np

#: Words whose ids a worker keeps; beyond this it starts afresh.
KEPT_WORDS = 600_000
_ready: dict[int, WordTokens] = {}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokens:
    """Ids, as little-endian unsigned 32-bit bytes, for a tokenizer that never joins words.

    The tokenizer must drop white space and lower the case, as word-level BPE
    with word ends does; then a text's ids are those of its words in a row.
    """

    SPLIT = "\x00"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.ids(self.SPLIT)
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def shared(cls, definition: str) -> WordTokens:
        """The worker's own instance for this definition."""
        key = zlib.crc32(definition.encode())
        if key not in _ready:
            _ready[key] = cls(definition)
        return _ready[key]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Tokenize new words, many at a time with a mark between them."""
        odd = [w for w in words if self.SPLIT in w]
        words = [w for w in words if self.SPLIT not in w]
        for w in odd:
            self.known[w] = self.ids(w).tobytes()
        for i in range(0, len(words), 64):
            some = words[i : i + 64]
            ids = self.ids(f" {self.SPLIT} ".join(some))
            cuts = np.flatnonzero(ids == self.mark[0])
            for w, a, b in zip(some, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]):
                self.known[w] = ids[a:b].tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known = {"": b""}
        out = []
        for text in texts:
            text = text or ""
            try:
                text.encode("latin-1")
                if "<|" not in text:  # else lower case might make a special token
                    text = text.lower()  # as the tokenizer does for these letters; fewer distinct words
            except UnicodeEncodeError:
                pass
            words = text.replace("\n", " ").split(" ")
            if new := set(words).difference(self.known):
                self.learn(list(new))
            out.append(b"".join(map(self.known.__getitem__, words)))
        return out
