"""The probability of words over all ways to cut them into vocabulary pieces."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np

SPACE = "▁"  # begins every word in the vocabulary
LONGEST = 16  # longer pieces are not used
LONG_WORD = 2_000  # longer words are taken one by one
STRETCH = 50_000  # characters of a long word whose pieces are held together


class PieceLattice:
    """Unigram model over the pieces of a vocabulary and the 256 bytes.

    A word is any sequence of pieces that spells it, after a mark for the
    space before it. Its probability is the sum over all of these sequences.
    Characters without a piece are spelled by their UTF-8 bytes, so every word
    has a probability. `log_p` holds the natural logarithms, pieces first.
    """

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.pieces, self.log_p = pieces, log_p
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.filled = np.zeros(1 << 20, dtype=bool)  # tells most other strings apart at once
        self.filled[hashes >> np.uint64(44)] = True

    @staticmethod
    def _step(h: np.ndarray, c: np.ndarray) -> np.ndarray:
        x = (h ^ (h >> np.uint64(29)) ^ c) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x << np.uint64(32))

    def _hash(self, piece: str) -> np.uint64:
        h = np.zeros(1, dtype=np.uint64)
        for c in piece:
            h = self._step(h, np.uint64(ord(c)))
        return h[0]

    def _edges(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the piece at each place of each word (-1: none) and its log probability."""
        h, edges = np.zeros(codes.shape, dtype=np.uint64), []
        n = codes.shape[1]
        for length in range(1, min(n, LONGEST) + 1):
            h = self._step(h[:, :n - length + 1], codes[:, length - 1:])
            piece = np.full(h.shape, -1, dtype=np.int32)
            rows = np.nonzero(self.filled[h >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.sorted, h[rows]), len(self.sorted) - 1)
            piece[rows] = np.where(self.sorted[at] == h[rows], self.order[at], -1)
            weight = np.where(piece >= 0, self.log_p[piece], -np.inf)
            if length == 1:
                for word, place in zip(*np.nonzero(piece < 0)):
                    weight[word, place] = self.log_p[self._spelled(codes[word, place])].sum()
            edges.append((piece, weight))
        return edges

    def _spelled(self, code: int) -> list[int]:
        return [len(self.pieces) + b for b in chr(code).encode(errors="surrogatepass")]

    def _forward(self, edges: list, n: int, words: int) -> np.ndarray:
        """Log probability of the first j characters, for each j."""
        alpha = np.full((n + 1, words), -np.inf)
        alpha[0] = 0
        for j in range(1, n + 1):
            for length in range(1, min(j, LONGEST) + 1):
                alpha[j] = np.logaddexp(alpha[j], alpha[j - length] + edges[length - 1][1][:, j - length])
        return alpha

    @staticmethod
    def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in `words` and character codes, for words of one length at a time."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for n in np.unique(lengths[lengths <= LONG_WORD]).tolist():
            places = np.flatnonzero(lengths == n)
            for some in np.array_split(places, max(1, len(places) * n // 200_000)):
                text = "".join([SPACE + words[i] for i in some.tolist()])
                codes = np.frombuffer(text.encode("utf-32-le", errors="surrogatepass"), dtype=np.uint32)
                yield some, codes.reshape(-1, n + 1).astype(np.uint64)

    @staticmethod
    def _long_words(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                yield i, np.frombuffer((SPACE + word).encode("utf-32-le", errors="surrogatepass"), dtype=np.uint32).astype(np.uint64)

    def _stretch(self, codes: np.ndarray, first: int) -> tuple[list, list, list, list]:
        """Start, end, number and log probability of the pieces that start in a stretch of a long word, by start."""
        edges = self._edges(codes[None, first:first + STRETCH + LONGEST - 1])
        known = [np.flatnonzero(weight[0, :STRETCH] > -np.inf) for _, weight in edges]
        start = np.concatenate(known) + first
        end = start + np.repeat(np.arange(1, len(edges) + 1), [len(at) for at in known])
        piece, weight = (np.concatenate([e[k][0, at] for e, at in zip(edges, known)]) for k in (0, 1))
        order = np.argsort(start, kind="stable")
        return tuple(x[order].tolist() for x in (start, end, piece, weight))

    def _forward_long(self, codes: np.ndarray) -> array:
        """`_forward` for one long word, which holds the pieces of one stretch at a time."""
        alpha = array("d", [-math.inf]) * (len(codes) + 1)
        alpha[0] = 0.0
        for first in range(0, len(codes), STRETCH):
            for start, end, _, weight in zip(*self._stretch(codes, first)):
                alpha[end] = _log_add(alpha[end], alpha[start] + weight)
        return alpha

    def _count_long(self, codes: np.ndarray, times: float, counts: np.ndarray) -> None:
        """Adds what `expected_counts` gives for one long word."""
        alpha = self._forward_long(codes)
        beta = array("d", [-math.inf]) * (len(codes) + 1)
        beta[-1] = math.log(times) - alpha[-1]
        for first in reversed(range(0, len(codes), STRETCH)):
            for start, end, piece, weight in zip(*(x[::-1] for x in self._stretch(codes, first))):
                onward = weight + beta[end]
                beta[start] = _log_add(beta[start], onward)
                used = math.exp(alpha[start] + onward)
                if piece >= 0:
                    counts[piece] += used
                else:
                    np.add.at(counts, self._spelled(int(codes[start])), used)

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        result = np.zeros(len(words))
        for places, codes in self._by_length(words):
            result[places] = self._forward(self._edges(codes), codes.shape[1], len(codes))[-1]
        for place, codes in self._long_words(words):
            result[place] = self._forward_long(codes)[-1]
        return result

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece and byte is expected in the words, each seen `times` times."""
        counts = np.zeros(len(self.log_p))
        for places, codes in self._by_length(words):
            edges, n = self._edges(codes), codes.shape[1]
            alpha = self._forward(edges, n, len(codes))
            beta = np.full((n + 1, len(codes)), -np.inf)
            beta[n] = np.log(times[places]) - alpha[n]
            for i in range(n - 1, -1, -1):
                for length in range(1, min(n - i, LONGEST) + 1):
                    beta[i] = np.logaddexp(beta[i], beta[i + length] + edges[length - 1][1][:, i])
            for length, (piece, weight) in enumerate(edges, 1):
                used = np.exp(alpha[:n - length + 1].T + weight + beta[length:].T)
                known = piece >= 0
                counts += np.bincount(piece[known], weights=used[known], minlength=len(counts))
                if length == 1:
                    for word, place in zip(*np.nonzero(~known)):
                        np.add.at(counts, self._spelled(codes[word, place]), used[word, place])
        for place, codes in self._long_words(words):
            self._count_long(codes, float(times[place]), counts)
        return counts


def _log_add(a: float, b: float) -> float:
    """The logarithm of the sum of two numbers given by theirs."""
    high, low = (a, b) if a > b else (b, a)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))
