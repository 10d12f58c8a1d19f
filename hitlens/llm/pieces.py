"""Whole texts to token ids with the tokenizers library, encoding each distinct piece of text once.

A tokenizer first cuts a text into words and then merges the characters inside each word, so equal
words always give equal ids. Texts are therefore cut at blanks that the tokenizer cuts at as well,
every distinct piece goes through the library once, and documents are put together from the pieces'
ids with array operations. The ids are the same as those of the whole text. A worker remembers at
most ``MEMORY`` pieces and starts afresh beyond that, which costs time but never changes a result.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces a worker remembers before it starts afresh.
MEMORY = 800_000
#: Texts are encoded in runs of about so many characters.
RUN_CHARS = 3_000_000
#: Stands before a piece that begins a text and so has no blank before it.
HEAD = "\ue000"

# A blank between white space is part of a longer run, which is cut as one; such texts go whole.
_BLANK_RUN = r"[\s\v\x{85}\p{Z}] (?:[\s\v\x{85}\p{Z}]|$)|" + HEAD
# A word that every tokenizer here keeps whole, and signs after it that are one more word.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch
_encoders: dict[tuple[str, bool], "PieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, keeps_blanks: bool) -> "PieceEncoder":
    """This worker's encoder for a tokenizer file; it lives as long as the worker."""
    if (path, keeps_blanks) not in _encoders:
        _encoders[path, keeps_blanks] = PieceEncoder(path, keeps_blanks)
    return _encoders[path, keeps_blanks]


class PieceEncoder:
    """Encodes arrays of texts; ``keeps_blanks`` for byte-level vocabularies, whose words hold the blank before them."""

    def __init__(self, path: str, keeps_blanks: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]  # a few, found in texts before any cutting
        self.keeps_blanks = keeps_blanks
        # A mark between pieces that always is one token of its own.
        self.mark = "\t" if keeps_blanks else " 0"
        self.mark_id = self.tokenizer.encode(self.mark.strip(" "), add_special_tokens=False).ids[0]
        # What the tokenizer makes of the blank and the capitals of a word before it merges characters.
        normalizer, word = self.tokenizer.normalizer, " Ab"
        word = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)[0][0]
        self.model, self.head, self.lowers = self.tokenizer.model, word[:-2], word.endswith("ab")
        # The signs by which the merges know the bytes of letters with accents.
        self.bytes = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.signs: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _add(self, pieces: list[str]) -> None:
        """Encodes new pieces: plain words by the merges alone, those that leave the mark alone in joint texts, the others one by one."""
        joint = self.mark + " "
        words, plain, rest = [], [], []
        merged: list[int] = []
        lengths: list[int] = []
        for p in pieces:
            if word := _WORD(p):
                stem, signs = word.groups()
                if self.lowers:
                    stem = stem.lower()
                if not stem.isascii():
                    stem = stem.translate(self.bytes)
                own = [t.id for t in self.model.tokenize(self.head + stem)]
                if signs:
                    if signs not in self.signs:
                        self.signs[signs] = self.tokenizer.encode(signs, add_special_tokens=False).ids
                    own += self.signs[signs]
                words.append(p)
                merged += own
                lengths.append(len(own))
            else:
                (rest if self.mark[-1] in p or not p or p[0] == HEAD or p[-1].isspace() else plain).append(p)
        ids, sizes = [np.array(merged, np.uint32)], [np.array(lengths, np.int64)]
        for at in range(0, len(plain), 5000):
            text = " " + joint.join(plain[at : at + 5000]) + self.mark
            got = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            mark = got == self.mark_id
            ids.append(got[~mark])
            sizes.append(np.diff(np.flatnonzero(mark), prepend=-1) - 1)
        texts = [p[1:] if p[:1] == HEAD else " " + p for p in rest]
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            sizes.append([len(ids[-1])])
        first, n = len(self.known), len(pieces)
        ends = self.used + np.cumsum(np.concatenate(sizes), dtype=np.int64)
        if first + n + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(len(self.starts) + n, np.int64)])
        self.starts[first + 1 : first + n + 1] = ends
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) // 2 + int(ends[-1] - self.used), np.uint32)])
        self.ids[self.used : ends[-1]] = np.concatenate(ids)
        self.used = int(ends[-1])
        self.known.update(zip(words + plain + rest, range(first, first + n)))

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """Places of the pieces in this encoder's memory, where new ones are added."""
        if len(self.known) + len(pieces) > MEMORY:
            self._forget()
        if new := [p for p in pieces if p not in self.known]:
            self._add(new)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and where each text starts (one more than texts). Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.keeps_blanks:
            whole = pc.match_substring_regex(texts, _BLANK_RUN).to_numpy(zero_copy_only=False)
            lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        else:
            whole = pc.match_substring(texts, HEAD).to_numpy(zero_copy_only=False)
            lists = pc.ascii_split_whitespace(texts)
        for token in self.added:
            whole = whole | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        if self.keeps_blanks:  # the first piece of a text has no blank before it
            heads = bounds[:-1]
            first, inner = np.unique(codes[heads], return_inverse=True)
            codes = codes.astype(np.int64)
            codes[heads] = len(words) + inner
            words += [HEAD + words[i] for i in first]
        numbers = self._numbers(words)[codes]
        begin, size = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        starts = ends[bounds]
        if whole.any():
            ids, starts = self._with_whole(texts, whole, ids, starts)
        return ids, starts

    def _with_whole(self, texts: pa.Array, whole: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids again, with those of the texts marked in ``whole`` from the library itself."""
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def runs(column: pa.Array, chars: int = RUN_CHARS) -> list[tuple[int, int]]:
    """Cuts an array of texts into ranges of rows with about ``chars`` characters each."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // chars
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(column)]]) if len(column) else np.zeros(1, int)
    return [(int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
