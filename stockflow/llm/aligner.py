"""Aligns the tokens that two vocabularies make of the same text, by the bytes they cover.

Neither vocabulary joins characters across a single space between two other
characters.  So a text is the row of its chunks between such spaces, and each
different chunk is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm.encoding import byte_characters, ragged

GAP = re.compile(r"(?<=\S) (?=\S)")
#: A space beside other white space; without one, all inner spaces of a text are gaps.
WIDE_GAP = re.compile(r"\s(?:(?<= )\s| )")
#: Letters and digits up to here are the same in every Unicode version.
LAST_STABLE = "ɏ"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the pairs of a chunk whose bytes one of the vocabularies does not give back.
BROKEN = 0xFFFFFFFF


def chunks_of(text: str) -> list[str]:
    if text[:1].isspace() or text[-1:].isspace() or WIDE_GAP.search(text):
        return GAP.split(text)
    return text.split(" ") if text else []


@dataclass
class Tokens:
    """Token ids of some chunks in a row, where each token's bytes end, and how many tokens each chunk has."""

    ids: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray


@dataclass
class Links:
    """All pairs of overlapping tokens of some chunks in a row, and how many each chunk has.

    A pair is one number, the first vocabulary's id times the second's size plus
    the second's id.  ``groups`` holds the bytes at which both end a token.
    """

    pairs: np.ndarray
    sizes: np.ndarray
    groups: np.ndarray
    a: Tokens
    b: Tokens
    chunk_ends: np.ndarray
    whole: np.ndarray


class Aligner:
    """Vocabulary A is a byte-level tokenizers file's text, B a sentencepiece model with byte fallback."""

    def __init__(self, model_a: str, model_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(model_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=model_b)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        vocabulary = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_a = [bytes(byte_of.get(c, 63) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        self.size_b = len(self.bytes_b)
        if len(self.bytes_a) * self.size_b > BROKEN:
            raise ValueError("the vocabularies have too many pairs")
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        ranks = {self.bytes_a[i]: i for i, t in vocabulary.items() if t not in special}
        self.fast_a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte-level vocabulary in a row, and how many each text has.

        The quick encoder takes all texts whose letters it surely splits alike, in one run.
        """
        plain = [i for i, t in enumerate(texts) if max(t) <= LAST_STABLE]
        rest = sorted(set(range(len(texts))) - set(plain))
        ids = np.array(self.fast_a.encode_ordinary("".join([texts[i] for i in plain])), np.int64)
        lengths = np.cumsum([len(texts[i].encode()) for i in plain], dtype=np.int64)
        sizes = np.zeros(len(texts), np.int64)
        sizes[plain] = per_chunk(np.cumsum(self.lengths_a[ids]), lengths)
        if rest:
            others = [e.ids for e in self.a.encode_batch([texts[i] for i in rest], add_special_tokens=False)]
            ids, sizes[rest] = np.concatenate([ids, flat(others)]), [len(x) for x in others]
        order = np.array(plain + rest, np.int64)
        starts = np.zeros(len(texts), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return ids[ragged(starts, sizes)], sizes

    def link(self, chunks: list[str]) -> Links:
        """Encodes and aligns chunks; those that either vocabulary changes have no tokens and are not ``whole``."""
        spaced = [" " + c for c in chunks]
        ids_a, sizes_a = self.encode_a(spaced)
        found = self.b.encode(chunks, num_threads=1)
        ids_b, sizes_b = flat(found), np.array([len(x) for x in found], np.int64)
        whole = self.unchanged(spaced, ids_a, sizes_a, self.bytes_a) & self.unchanged(spaced, ids_b, sizes_b, self.bytes_b)
        a, b = tokens(ids_a, sizes_a, whole, self.lengths_a), tokens(ids_b, sizes_b, whole, self.lengths_b)
        ends = np.union1d(a.ends, b.ends)
        pairs = a.ids[np.searchsorted(a.ends, ends)] * self.size_b + b.ids[np.searchsorted(b.ends, ends)]
        chunk_ends = np.concatenate([[0], a.ends])[np.cumsum(a.sizes)]
        return Links(pairs.astype(np.uint32), per_chunk(ends, chunk_ends), np.intersect1d(a.ends, b.ends, assume_unique=True),
                     a, b, chunk_ends, whole)

    @staticmethod
    def unchanged(texts: list[str], ids: np.ndarray, sizes: np.ndarray, token_bytes: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text join to its bytes."""
        parts = [token_bytes[i] for i in ids.tolist()]
        ends = np.cumsum(sizes).tolist()
        return np.array([b"".join(parts[i:j]) == t.encode() for i, j, t in zip([0, *ends], ends, texts, strict=False)], bool)


def flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


def tokens(ids: np.ndarray, sizes: np.ndarray, whole: np.ndarray, lengths: np.ndarray) -> Tokens:
    ids = ids[np.repeat(whole, sizes)]
    return Tokens(ids, np.cumsum(lengths[ids]), sizes * whole)


def per_chunk(ends: np.ndarray, chunk_ends: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(ends, chunk_ends, side="right"), prepend=0)


def group_texts(links: Links) -> list[str]:
    """The groups of every chunk as text: ids of A, a bar and ids of B, groups parted by semicolons."""
    a, b = (list(map(str, t.ids.tolist())) for t in (links.a, links.b))
    ends_a, ends_b = ((np.searchsorted(t.ends, links.groups) + 1).tolist() for t in (links.a, links.b))
    groups = [f"{','.join(a[i:j])}|{','.join(b[k:m])}"
              for i, j, k, m in zip([0, *ends_a], ends_a, [0, *ends_b], ends_b, strict=False)]
    last = np.searchsorted(links.groups, links.chunk_ends, side="right").tolist()
    return [";".join(groups[i:j]) for i, j in zip([0, *last], last, strict=False)]
