"""Word-level byte-pair encoding, each distinct word computed once.

For vocabularies in the tokenizers JSON format that lower-case text, drop white
space and mark word ends.  Such an encoding never joins characters across white
space, so a text's ids are its words' ids in a row.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import batched, islice

import numpy as np
import regex
from tokenizers import Tokenizer

#: Unicode white space.  ``str.split`` also splits at four control characters that are not white space.
SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
CONTROLS = "\x1c\x1d\x1e\x1f"
MEMO_WORDS = 400_000
SPLIT_WORDS = 10_000
#: Characters whose case, kind and composition no version of Unicode changes.
LATIN = re.compile("[\\x00-\\u024f]*")

Runs = tuple[np.ndarray, np.ndarray]


def words_of(text: str) -> list[str]:
    if any(c in text for c in CONTROLS):
        return [w for w in SPACE.split(text) if w]
    return text.split()


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, .. of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def run_sums(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``sizes``, each of the given number of entries."""
    done = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    return done[ends] - done[ends - counts]


def counted(pieces: list[str]) -> tuple[np.ndarray, list[str]]:
    """The number of pieces before each line end, and the pieces without line ends."""
    return np.diff([i for i, p in enumerate(pieces) if p == "\n"], prepend=-1) - 1, [p for p in pieces if p != "\n"]


class Memo:
    """Ids of words, computed once per word: a function from words to (ids per word, all ids in a row).

    Beyond ``limit`` words it forgets all but the half that was asked for most.
    """

    def __init__(self, compute: Callable[[list[str]], Runs], limit: int = MEMO_WORDS):
        self.compute, self.limit = compute, limit
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.sizes = self.starts = self.asked = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.asked = np.concatenate([self.asked, np.zeros(len(sizes), np.int64)])

    def shrink(self) -> None:
        often = self.asked > max(1, np.partition(self.asked, -self.limit // 2)[-self.limit // 2])
        words, sizes = [w for w, keep in zip(self.number, often.tolist(), strict=True) if keep], self.sizes[often]
        ids = self.ids[ragged(self.starts[often], sizes)]
        self.__init__(self.compute, self.limit)
        self.number.update(zip(words, range(len(words)), strict=True))
        self.add(sizes, ids)

    def __call__(self, words: list[str]) -> Runs:
        if len(self.number) > self.limit:
            self.shrink()
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if new := list(islice(reversed(self.number), len(self.number) - known))[::-1]:
            self.add(*self.compute(new))
        self.asked += np.bincount(numbers, minlength=len(self.asked))
        sizes = self.sizes[numbers]
        return sizes, self.ids[ragged(self.starts[numbers], sizes)]


class WordVocabulary:
    """The parts of a tokenizer file that split text into pieces and name the pieces' symbols."""

    def __init__(self, model: str):
        spec = json.loads(model)
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        steps = spec["normalizer"]["normalizers"]
        kinds = [n["type"] for n in steps]
        if spec["model"].get("end_of_word_suffix") != "</w>" or kinds != ["NFC", "Replace", "Lowercase"] or not split["invert"]:
            raise ValueError("not a lower-casing word-end vocabulary")
        split = split | {"pattern": {"Regex": split["pattern"]["Regex"] + "|\\n"}}
        self.pieces = regex.compile(split["pattern"]["Regex"])
        #: The tokenizers library without its merges, for words beyond Latin letters: Python knows other versions of Unicode.
        self.splitter = Tokenizer.from_str(json.dumps({
            "version": spec["version"], "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []},
            "normalizer": {"type": "Sequence", "normalizers": [n for n in steps if n["type"] != "Replace"]}, "pre_tokenizer": split}))
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.specials: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")

    def split(self, words: list[str]) -> tuple[np.ndarray, list[str]]:
        """The number of pieces of each word, and all pieces in a row."""
        others = [i for i, w in enumerate(words) if not LATIN.fullmatch(w)]
        latin = list(words)
        for i in others:
            latin[i] = ""
        found = self.pieces.findall(unicodedata.normalize("NFC", "\n".join(latin) + "\n").lower())
        counts, pieces = counted(found)
        if others:
            starts = (np.cumsum(counts) - counts)[others]
            normal, cut = self.splitter.normalizer.normalize_str, self.splitter.pre_tokenizer.pre_tokenize_str
            split = [counted([p for p, _ in cut(normal("\n".join(words[i] for i in block) + "\n"))])
                     for block in batched(others, SPLIT_WORDS)]
            counts[others] = np.concatenate([c for c, _ in split])
            pieces = np.insert(np.array(pieces, object), np.repeat(starts, counts[others]), [p for _, ps in split for p in ps]).tolist()
        return counts, pieces

    def encoder(self, piece_ids: Callable[[list[str]], Runs], remembered: int = MEMO_WORDS) -> Memo:
        """Encodes words by way of their pieces, whose ids ``piece_ids`` gives; ``remembered`` bounds its memory."""
        pieces = Memo(piece_ids, remembered)

        def plain(words: list[str]) -> Runs:
            counts, parts = self.split(words)
            sizes, ids = pieces(parts)
            return run_sums(sizes, counts), ids

        def compute(words: list[str]) -> Runs:
            odd = [i for i, w in enumerate(words) if "<" in w and self.special.search(w)]
            if not odd:
                return plain(words)
            parts = [[w] for w in words]
            for i in odd:
                parts[i] = [p for p in self.special.split(words[i]) if p]
            flat = [p for part in parts for p in part]
            sizes, ids = plain(["" if p in self.specials else p for p in flat])
            named = [i for i, p in enumerate(flat) if p in self.specials]
            ids = np.insert(ids, (np.cumsum(sizes) - sizes)[named], [self.specials[flat[i]] for i in named])
            sizes[named] = 1
            return run_sums(sizes, np.array([len(p) for p in parts])), ids

        return Memo(compute, remembered)


def encode_texts(encoder: Callable[[list[str]], Runs], texts: Iterable[str | None]) -> Runs:
    """The number of ids of each text and all ids in a row; null counts as empty."""
    split = [words_of(text) if text else [] for text in texts]
    sizes, ids = encoder([w for text in split for w in text])
    return run_sums(sizes, np.array([len(text) for text in split], np.int64)), ids


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(prints)))}
    return [others.get(b, chr(b)) for b in range(256)]


def read_model(path: str | None = None) -> str:
    """A tokenizer file's text; the word vocabulary in the folder ``TOKENIZER_DIR`` unless a path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
