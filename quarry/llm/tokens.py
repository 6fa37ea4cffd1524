"""Token ids of whole texts, word by word, with the ids of known words remembered."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers, and the longest one that is kept.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 64

_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
#: Where ASCII punctuation other than an apostrophe follows a letter or digit, and
#: after a single line break between visible characters. Lower-casing a dotted capital I
#: leaves a mark that belongs to what follows.
_CUT = re.compile(r"(?<=[^\W_\u0130])(?=[!-&(-/:-@\[-`{-~])|(?<=\S\n)(?=\S)")
#: Words of letters that normalizers only lower-case.
_LETTERS = re.compile(r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies: itself,
    or the next one from 256 on for bytes that are not visible in Latin-1."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Ids(dict):
    """Little-endian 32-bit ids of strings, filled in on demand."""

    def __init__(self, tokenizer: Tokenizer, before: str, inner: _Ids | None = None):
        super().__init__()
        self.tokenizer, self.before, self.inner = tokenizer, before, self if inner is None else inner
        self.model, self.bytes = tokenizer.model, byte_characters()
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.start = tokenizer.pre_tokenizer.pre_tokenize_str(before + "a")[0][0][:-1]  # what the model sees of the space

    def __missing__(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):
            # Nothing splits such a word, so the model can merge it without the steps around it.
            content = (word.lower() if self.lower else word).encode().decode("latin-1").translate(self.bytes)
            ids = [token.id for token in self.model.tokenize(self.start + content)]
        elif cut := _CUT.search(word):
            return self._keep(word, self[word[: cut.start()]] + self.inner[word[cut.start():]])
        else:
            # The batch call leaves out character offsets, which are not needed here.
            ids = self.tokenizer.encode_batch_fast([self.before + word], add_special_tokens=False)[0].ids
        return self._keep(word, struct.pack(f"<{len(ids)}I", *ids))

    def _keep(self, word: str, packed: bytes) -> bytes:
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = packed
        return packed


class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are cut before each single space that a visible character follows. This is
    exact for tokenizers that split at such places before merging, as byte-level BPE
    with the usual pattern does, and as those that drop white space do. They also split
    between a letter or digit and punctuation, and after a single line break, so new
    words are cut there once more. Texts that hold the string of an added token are
    encoded in one call.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = _Ids(self.tokenizer, "")
        self.later = _Ids(self.tokenizer, " ", self.first)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for NULL or empty."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *later = _WORD_START.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TextEncoder(path)
