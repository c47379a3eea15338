"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces.

A unigram vocabulary scores a path by summing its piece scores. A BPE vocabulary has merge ranks
instead, but its encoding is the unique path in which every adjacent pair of pieces is unchanged
when re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For
BPE, the search allows only those transitions, and so produces the same ids as applying the merges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

_MAX_CACHED_PAIRS = 500_000
_PIECE = ""

# A state is the end of the best path to a position: [position, backpointer, piece, ids, score].
_POSITION, _BACK, _LAST_PIECE, _IDS, _SCORE = range(5)


class StreamingViterbi:
    """Streaming tokenizer for unigram and BPE vocabularies.

    `pieces` maps each piece to its id and score, and `encode_unknown` returns the ids for an
    out-of-vocabulary character. If `is_bpe` is set, the scores are BPE merge priorities.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        encode_unknown: Callable[[str], Sequence[int]],
        is_bpe: bool,
    ) -> None:
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._spell_unknown = encode_unknown
        self._unknown_score = min(self._scores.values(), default=0) - 10
        self._merges = is_bpe
        self._pairs: dict[tuple[str, str], bool] = {}
        self._trie: dict = {}
        for piece, (token_id, score) in pieces.items():
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[_PIECE] = (piece, (token_id,), score)

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each token id as soon as no later character can change it.

        The window holds the start states of pieces that are still being matched, so its size is
        bounded by the length of the longest piece. Once all their backpointers converge on a common
        ancestor, the path up to that state is final and is emitted and released.
        """
        trie = self._trie
        step_fn = self._merged_step if self._merges else self._scored_step
        committed = latest = [0, None, "", (), 0.0]
        window = [(latest, trie)]
        for position, character in enumerate(characters, 1):
            prev_size = len(window)
            window = [
                (start, node[character]) for start, node in window if character in node
            ]
            best = step_fn(window, position)
            if not window or window[-1][0] is not latest or _PIECE not in window[-1][1]:
                best = self._or_unknown(best, latest, character)
            latest = best
            window.append((latest, trie))
            if len(window) <= prev_size and window[0][0] is not committed:
                ancestor = _common_ancestor(window)
                if ancestor is not committed:
                    yield from _ids_between(committed, ancestor)
                    committed, ancestor[_BACK] = ancestor, None
        yield from _ids_between(committed, latest)

    def _scored_step(self, window: list, position: int) -> list | None:
        best = None
        for start, node in window:
            if _PIECE in node:
                piece, ids, score = node[_PIECE]
                if best is None or start[_SCORE] + score > best[_SCORE]:
                    best = [position, start, piece, ids, start[_SCORE] + score]
        return best

    def _merged_step(self, window: list, position: int) -> list | None:
        for start, node in window:
            if _PIECE in node:
                piece, ids, _ = node[_PIECE]
                allowed = self._pairs.get((start[_LAST_PIECE], piece))
                if (
                    allowed
                    or allowed is None
                    and self._stay_apart(start[_LAST_PIECE], piece)
                ):
                    return [position, start, piece, ids, 0.0]
        return None

    def _or_unknown(self, best: list | None, start: list, character: str) -> list:
        """Return the better of `best` and a transition over an out-of-vocabulary character."""
        score = start[_SCORE] + self._unknown_score
        if best is not None and (self._merges or best[_SCORE] >= score):
            return best
        ids = tuple(self._spell_unknown(character))
        return [start[_POSITION] + 1, start, character, ids, score]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding `left + right` produces the same two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            merge_idx = priorities.index(max(priorities))
            if priorities[merge_idx] == -math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        if len(self._pairs) >= _MAX_CACHED_PAIRS:
            self._pairs.clear()
        return self._pairs.setdefault(
            (left, right), parts == ([left, right] if left else [right])
        )


def _common_ancestor(window: list) -> list:
    ancestor = window[0][0]
    for state, _ in window:
        while state is not ancestor:
            if state[_POSITION] > ancestor[_POSITION]:
                state = state[_BACK]
            else:
                ancestor = ancestor[_BACK]
    return ancestor


def _ids_between(ancestor: list, state: list) -> list[int]:
    ids: list[int] = []
    while state is not ancestor:
        ids[:0] = state[_IDS]
        state = state[_BACK]
    return ids
