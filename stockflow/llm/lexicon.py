"""A minimal acyclic transducer from frequent words to their token ids, memory-mapped by its readers.

Words that share an ending share its states.  The numbers on a word's path add
up to the word's place in sorted order, which selects its run of ids.
"""

from __future__ import annotations

import numpy as np

PARTS = (("edges", np.int64), ("targets", np.int64), ("numbers", np.int64), ("final", np.int64),
         ("starts", np.int64), ("ids", np.int64))


def minimal_states(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """Transitions and finality of every state, and the start state, for distinct words in sorted order.

    States are made equal as soon as no later word can change them, so memory
    follows the result and not the word list.
    """
    states: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[int, int], bool]] = [({}, False)]
    previous = b""

    def close(length: int) -> None:
        while len(path) > length + 1:
            edges, ends = path.pop()
            key = (ends, *edges.items())
            if key not in known:
                known[key] = len(states)
                states.append(edges)
                final.append(ends)
            path[-1][0][previous[len(path) - 1]] = known[key]

    for word in words:
        same = next((i for i, (x, y) in enumerate(zip(word, previous)) if x != y), min(len(word), len(previous)))
        close(same)
        path.extend(({}, False) for _ in word[same:])
        path[-1] = (path[-1][0], True)
        previous = word
    close(0)
    states.append(path[0][0])
    final.append(path[0][1])
    return states, final, len(states) - 1


def lexicon_file(words: list[bytes], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """Compiles distinct non-empty words with their ids (``sizes[i]`` ids for word i) into the content of one file."""
    order = sorted(range(len(words)), key=words.__getitem__)
    states, final, root = minimal_states([words[i] for i in order])
    accepted: list[int] = []
    edges = []
    for s, (out, ends) in enumerate(zip(states, final, strict=True)):
        number = int(ends)
        for byte, to in sorted(out.items()):
            edges.append((s << 8 | byte, to, number))
            number += accepted[to]
        accepted.append(number)
    keys, targets, numbers = np.array(edges, np.int64).reshape(-1, 3).T
    starts = np.cumsum(sizes) - sizes
    runs = [ids[starts[i]:starts[i] + sizes[i]] for i in order]
    columns = {"edges": keys, "targets": targets, "numbers": numbers, "final": np.array(final),
               "starts": np.cumsum([0] + [len(r) for r in runs]), "ids": np.concatenate([ids[:0], *runs])}
    head = np.array([root, max(map(len, words), default=0), *(len(columns[n]) for n, _ in PARTS)], np.int64)
    return b"".join([head.tobytes(), *(columns[name].astype(kind).tobytes() for name, kind in PARTS)])


class Lexicon:
    """Looks up many words at once, a byte of each at a time."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        self.root, self.longest, *lengths = data[:2 + len(PARTS)].tolist()
        bounds = np.cumsum([2 + len(PARTS), *lengths])
        self.edges, self.targets, self.numbers, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip(bounds, bounds[1:]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for words that are not in the lexicon."""
        sizes = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        found, state = np.zeros(len(words), np.int64), np.full(len(words), self.root, np.int64)
        live = np.flatnonzero((sizes <= self.longest) & (sizes > 0) & (len(self.edges) > 0))
        found[np.setdiff1d(np.arange(len(words)), live)] = -1
        for step in range(self.longest):
            live = live[sizes[live] > step]
            if not len(live):
                break
            key = state[live] << 8 | text[starts[live] + step]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            there = self.edges[at] == key
            found[live[~there]] = -1
            live, at = live[there], at[there]
            state[live] = self.targets[at]
            found[live] += self.numbers[at]
        return np.where((found >= 0) & (self.final[state] == 1), found, -1)
