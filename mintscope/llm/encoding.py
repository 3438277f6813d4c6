"""Token ids of whole texts, with a memory of the words seen before."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Line ends, marks and words: the tokenizers' patterns never join one kind with the next.
_RUNS = re.compile(r"\n|[.,;:!?|#$%&*]+|[^\W_]+")
# Anything else, which may belong to what stands beside it.
_TIED = re.compile(r"\n\n|[_İ]|[^\w\n.,;:!?|#$%&*]")

#: Longer words hardly come back.
_REMEMBERED = 64
_PACK = [struct.Struct(f"<{n}I").pack for n in range(_REMEMBERED)]


def _packed(ids: list[int]) -> bytes:
    return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else struct.pack(f"<{len(ids)}I", *ids)


class _Memory(dict):
    """Ids of words as little-endian 32-bit integers, encoded when first asked for.

    Holds up to ``limit`` words in two halves.  When the newer half is full, the older one goes,
    so a word in steady use is never forgotten.
    """

    def __init__(self, encode, limit: int):
        super().__init__()
        self._encode, self._half, self._older = encode, limit // 2, {}

    def __missing__(self, word: str) -> bytes | None:
        found = self._older[word] if word in self._older else self._encode(word)
        if len(word) <= _REMEMBERED:
            if len(self) >= self._half:
                self._older = dict(self)
                self.clear()
            self[word] = found
        return found


def _only_lowers(normalizer: dict | None) -> bool:
    """Whether a normalizer does no more to ASCII letters than make them lower-case."""
    steps = (normalizer or {}).get("normalizers", [normalizer])
    harmless = ({"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})
    return {"type": "Lowercase"} in steps and all(step in harmless for step in steps)


class WordEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does, but faster.

    Both kinds of tokenizer file cut a text before a space that stands alone
    between two words, so words can be encoded one by one and remembered.  A text
    with other white space beside a space goes to the tokenizer whole.  ``spaced``
    says that a token may begin with the space before its word (byte-level files).
    So does one that may hold a special token's string, which the tokenizer turns into that token.
    The memory holds at most ``limit`` words.
    """

    def __init__(self, path: str, spaced: bool, limit: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._starts = {start for token in added for start in (token[0].lower(), token[0].upper())}
        # The tokenizer may look for them after lower-casing.
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE)
        self._model = self._tokenizer.model
        self._normal = self._tokenizer.normalizer
        self._lowers = _only_lowers(json.loads(self._tokenizer.to_str())["normalizer"])
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        lead = " " if spaced else ""
        mark = self._bytes.pre_tokenize_str(lead)[0][0] if spaced else ""
        self._first = _Memory(lambda word: self._word(word, "", ""), limit // 4 if spaced else limit)
        self._later = _Memory(lambda word: self._word(word, lead, mark), limit) if spaced else self._first

    def _ids(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _word(self, word: str, lead: str, mark: str) -> bytes | None:
        if word.isalpha() and (word.isascii() or max(word) < "ɐ"):
            # Letters are one unit to the tokenizer's pattern: straight to its merges.
            if self._normal is None:
                letters = word
            else:
                letters = word.lower() if self._lowers and word.isascii() else self._normal.normalize_str(word)
            if letters.isalpha():
                if not letters.isascii():
                    letters = self._bytes.pre_tokenize_str(letters)[0][0]
                return _packed([token.id for token in self._model.tokenize(mark + letters)])
        if not word or word[0].isspace() or word[-1].isspace():
            return None  # the space before or after it can't be told from this one
        runs = _RUNS.findall(word)
        if len(runs) == 1 or _TIED.search(word):
            return self._ids(lead + word)
        return b"".join([(self._later if lead else self._first)[runs[0]], *map(self._first_run, runs[1:])])

    def _first_run(self, run: str) -> bytes:
        found = self._first[run]
        return self._ids(run) if found is None else found

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as consecutive little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(start in text for start in self._starts) and self._added.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        found = [self._first[first], *map(self._later.__getitem__, words)]
        return self._ids(text) if None in found else b"".join(found)


@lru_cache(maxsize=2)
def word_encoder(path: str, spaced: bool) -> WordEncoder:
    """The encoder for a tokenizer file, which a Python worker keeps with its words from task to task."""
    return WordEncoder(path, spaced)
