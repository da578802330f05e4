"""Tokenise whole text blocks by encoding every distinct word once."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from chargewise.llm.words import NOT_SPACE, Words, find_words

#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 3_000_000

_LETTER, _DIGIT, _OTHER, _SPACE, _WIDE = range(5)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[~NOT_SPACE] = _SPACE
_KINDS[0x80:] = _WIDE
_JOINS_BOTH = np.zeros(256, dtype=bool)
_JOINS_BOTH[[ord("'"), ord("<"), ord(">"), *range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]] = True


class WordTokenizer:
    """Ids of the tokenizer's own ``encode`` for texts in a vocabulary with word ends.

    The vocabulary drops white space and never merges across it, so a text's ids
    are those of its words in order.  Words are split further where an ASCII
    letter run, a digit or other signs meet, which the tokenizer splits as well;
    words with an apostrophe, an angle bracket, or characters whose kind needs
    Unicode tables stay whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        if settings["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path}: a vocabulary with word ends is needed")
        # For words that are lower-cased and split already.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    @staticmethod
    @cache
    def shared(path: str) -> "WordTokenizer":
        """One tokenizer, with what it remembers, for all tasks of a worker process."""
        return WordTokenizer(path)

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # sorted
        self.where = np.zeros((2, 0), dtype=np.int64)  # start and number of ids
        self.ids = np.zeros(0, dtype=np.uint16 if len(self.ends_word) <= 1 << 16 else np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Token ids of each text ``data[bounds[i]:bounds[i + 1]]``."""
        (starts, ends, keys, first), simple = self._parts(data, bounds)
        unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == unique[inside]
        if not known.all():
            if len(self.keys) > REMEMBERED_WORDS:
                self._forget()
                known[:] = False
            at = at[~known]
            self._learn(unique[~known], data, starts[at], ends[at], simple[at])
            place = np.searchsorted(self.keys, unique)
        begin, count = self.where[:, place[back]]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return np.split(ids, total[first[1:-1]])

    def _parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
        """Parts of words that the tokenizer never merges, and which of them are ``plain``."""
        kinds = _KINDS[data]
        wide = kinds == _WIDE
        special = wide & ~self._plain_wide(data) | _JOINS_BOTH[data]
        kinds[wide] = _LETTER
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        if not special.any():
            parts = find_words(data, bounds, cuts=cuts)
            return parts, np.ones(len(parts.keys), dtype=bool)
        count = np.concatenate(([0], np.cumsum(special)))
        words = find_words(data, bounds)
        whole = count[words.ends] != count[words.starts]
        cover = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(cover, words.starts[whole], 1)
        np.add.at(cover, words.ends[whole], -1)
        cuts &= np.cumsum(cover[:-1], dtype=np.int8) == 0
        parts = find_words(data, bounds, cuts=cuts)
        return parts, count[parts.ends] == count[parts.starts]

    @staticmethod
    def _plain_wide(data: np.ndarray) -> np.ndarray:
        """Bytes of the letters from U+00C0 to U+00FF, which are all that is common in Latin scripts."""
        lead = data == 0xC3
        letter = np.zeros(len(data), dtype=bool)
        letter[1:] = lead[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter[:-1] |= letter[1:]
        return letter

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, simple: np.ndarray) -> None:
        """Encode new words; ``keys`` are sorted."""
        raw = data.tobytes()
        counts, ids = np.zeros(len(keys), dtype=np.int64), [self.ids]
        # Simple words are encoded in lines: each ends with the one id that carries its word end.
        words = [raw[a:b] for a, b in zip(starts[simple].tolist(), ends[simple].tolist(), strict=True)]
        lines = [b" ".join(words[k : k + 256]).decode().lower() for k in range(0, len(words), 256)]
        if lines:
            got = np.concatenate([coded.ids for coded in self.plain.encode_batch_fast(lines, add_special_tokens=False)])
            counts[simple] = np.diff(np.flatnonzero(self.ends_word[got]) + 1, prepend=0)
            ids.append(got)
        rest = [raw[a:b].decode() for a, b in zip(starts[~simple].tolist(), ends[~simple].tolist(), strict=True)]
        if rest:
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
            counts[~simple] = [len(c) for c in coded]
            ids.append(np.concatenate(coded))
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        begin = np.zeros(len(keys), dtype=np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order] + len(self.ids)
        self.ids = np.concatenate(ids).astype(self.ids.dtype)
        place = np.searchsorted(self.keys, keys)
        self.where = np.insert(self.where, place, np.stack([begin, counts]), axis=1)
        self.keys = np.insert(self.keys, place, keys)
