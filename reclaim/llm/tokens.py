"""Token ids of whole texts, encoding every distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer


_STOP = re.compile(rb"[.,](?<=[a-z0-9].)(?![^\x20\x09-\x0D])")
#: First byte of the combining marks U+0300 to U+033F in UTF-8.
_MARK = b"\xcc"


class _Codes(dict):
    """Numbers words as they are first looked up and remembers the new ones."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens around them.

    Tokenizers that drop white space encode each word on its own, so a text's ids are
    its words' ids in a row; those of words met before are looked up.  Where the
    tokenizer ignores case and sets off final stops as well, words are looked up in lower
    case and without them.  Other tokenizers encode each text as it is.  At most about
    ``WORDS`` words are remembered.
    """

    WORDS = 600_000
    #: Words of a text that are looked up at once, which bounds the memory a long text takes.
    BLOCK = 100_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        apart = self._ids("a") + self._ids("b")
        self.by_word = self._ids(" a \n b ") == apart and bool(apart)
        stems = [i for x in ("ab", ",", "cd", ".") for i in self._ids(x)]
        self.by_stem = self.by_word and self._ids("Ab, CD.") == stems
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for, if the vocabulary writes every byte as one character.
        self._size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._size[i] = len(token.removesuffix(suffix))
        self._special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._codes = _Codes()
        self._flat = np.empty(8 * self.WORDS, np.uint32)
        self._ends = np.zeros(self.WORDS + self.BLOCK + 2, np.int64)
        self._again = np.zeros(self.WORDS + self.BLOCK + 2, bool)

    def _trim(self) -> None:
        """Forget the words that were met only once, which are most of them."""
        word, kept = list(self._codes), np.flatnonzero(self._again[:len(self._codes)])
        ids, length = self._gather(kept)
        self._forget()
        if len(kept) <= self.WORDS // 2:
            self._codes.update((word[c], n) for n, c in enumerate(kept.tolist()))
            self._flat[:len(ids)] = ids
            self._ends[1:len(kept) + 1] = np.cumsum(length)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; none for a null text."""
        if not self.by_word:
            yield from (np.array(self._ids(t or ""), np.uint32) for t in texts)
            return
        for some in in_batches((self._words((t or "").encode()) for t in texts), len, self.BLOCK):
            word = list(chain(*some))
            parts = [self._look_up(word[at:at + self.BLOCK]) for at in range(0, max(1, len(word)), self.BLOCK)]
            ids, length = (np.concatenate(x) for x in zip(*parts))
            ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *map(len, some)])]
            yield from (ids[a:b] for a, b in zip(ends, ends[1:]))

    def _words(self, text: bytes) -> list[bytes]:
        """Parts of a text that are encoded on their own.

        Lower case must not turn text into a special token, nor let a letter join with a
        combining mark that its capital does not join with; such texts stay as they are.
        """
        if self.by_stem:
            lower = text.lower()
            if _MARK not in text and not any(token in lower for token in self._special):
                text = _STOP.sub(rb" \g<0>", lower)
        return text.split()

    def _look_up(self, word: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each word has."""
        if len(self._codes) > self.WORDS:
            self._trim()
        known = len(self._codes)
        code = np.fromiter(map(self._codes.__getitem__, word), np.int64, len(word))
        self._again[code[code < known]] = True
        if self._codes.new:
            self._learn(self._codes.new, known)
            self._codes.new.clear()
        return self._gather(code)

    def _gather(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self._ends[code]
        length = self._ends[code + 1] - start
        return self._flat[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())], length

    def _learn(self, new: list[bytes], known: int) -> None:
        """Encode new words as one text and tell by the bytes that each id stands for which ids are whose."""
        text = b" ".join(new).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        reached, ends = np.cumsum(self._size[ids]), np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        last = np.searchsorted(reached, ends)
        if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
            counts = np.diff(last, prepend=-1)
        else:
            # The tokenizer changes some words' bytes, so the places of the ids in the text decide.
            found = self.tokenizer.encode(text, add_special_tokens=False)
            starts = np.cumsum([0, *(len(word.decode()) + 1 for word in new[:-1])])
            places = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            ids, counts = np.array(found.ids, np.uint32), np.bincount(np.searchsorted(starts, places, "right") - 1, minlength=len(new))
        first, ends = self._ends[known], self._ends[known] + np.cumsum(counts)
        if ends[-1] > len(self._flat):
            self._flat = np.concatenate([self._flat, np.empty(max(len(self._flat), len(ids)), np.uint32)])
        self._flat[first:ends[-1]] = ids
        self._ends[known + 1:known + 1 + len(new)] = ends

    def id_bytes(self) -> int:
        """Bytes that hold any id of the vocabulary: 2 or 4."""
        return 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_batches(rows: Iterable, size, most: int) -> Iterator[list]:
    """Lists of rows whose summed ``size(row)`` stays near ``most``, so that no batch outgrows memory."""
    some, total = [], 0
    for row in rows:
        some.append(row)
        total += size(row)
        if total >= most:
            yield some
            some, total = [], 0
    if some:
        yield some
