"""Viterbi segmentation of sorted words, sharing the forward pass between common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A prefix's forward scores do
not depend on what follows it, so they are kept on a stack and each trie node is scored once.

A unigram model scores a transition by its piece. A BPE model has merge priorities instead of
probabilities, but can use the same pass: a piece sequence is the BPE encoding if and only if
encoding each adjacent pair in isolation yields that same pair. All other transitions score negative
infinity, so the only remaining path is the encoding the model was trained with.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

from passagemill.llm.piece_model import PieceModel

_NEG_INF = -math.inf
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 500_000


class SharedPrefixViterbi:
    """Maps sorted words to their piece ids."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._forget()

    def __call__(self, words: list[str]) -> Iterator[list[int]]:
        has_unique_path = self.model.merges_pairs
        if self.n_remembered > _MAX_CACHED_STEPS:
            self._forget()
        # One entry per prefix of the current word: (best score, last piece, outgoing transitions).
        stack = [(0.0, "", self.states[""][0])]
        prev_word = ""
        for word in words:
            common_prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]

            transitions = stack[-1][2]
            for char in word[common_prefix_len:]:
                transitions, candidates = transitions[char]
                best_score, best_piece = _NEG_INF, char
                for length, piece, step_scores in candidates:
                    score, prev_piece, _ = stack[-length]
                    score += step_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if has_unique_path:
                            break
                stack.append((best_score, best_piece, transitions))
            yield self._trace_back(stack)
            prev_word = word

    def _trace_back(self, stack: list[tuple]) -> list[int]:
        model, ids, end = self.model, [], len(stack) - 1
        while end:
            piece = stack[end][1]
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
            end -= len(piece)
        return ids[::-1]

    def _forget(self) -> None:
        self.n_remembered = 0
        self.states = _Memo(self._state)
        self.steps = _Memo(lambda piece: _Memo(partial(self._step_score, piece)))

    def _state(self, suffix: str) -> tuple[dict, list]:
        """Return the character transitions and candidate final pieces for text ending in ``suffix``.

        The last character is always a candidate, even if it is out of vocabulary.
        """
        suffixes = (suffix[start:] for start in range(len(suffix)))
        pieces = [
            piece for piece in suffixes if piece in self.model.ids or len(piece) == 1
        ]
        candidates = [(len(piece), piece, self.steps[piece]) for piece in pieces]
        return _Memo(partial(self._move, suffix)), candidates

    def _move(self, suffix: str, char: str) -> tuple[dict, list]:
        self.n_remembered += 1
        suffix += char
        while len(suffix) > 1 and suffix not in self.beginnings:
            suffix = suffix[1:]
        return self.states[suffix]

    def _step_score(self, piece: str, prev_piece: str) -> float:
        self.n_remembered += 1
        if not self.model.merges_pairs:
            return self.model.scores.get(piece, self.unknown_score)
        return 0.0 if self._merges_into(prev_piece, piece) else _NEG_INF

    def _merges_into(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE-encoding the two concatenated pieces yields the same pieces.

        The highest-priority pair is merged first, with ties going to the leftmost.
        """
        get_priority = self.model.scores.get
        symbols = list(prev_piece + piece)
        priorities = [
            get_priority(left + right, _NEG_INF)
            for left, right in zip(symbols, symbols[1:])
        ]
        while priorities and (max_priority := max(priorities)) > _NEG_INF:
            index = priorities.index(max_priority)
            symbols[index] += symbols.pop(index + 1)
            del priorities[index]
            if index > 0:
                priorities[index - 1] = get_priority(
                    symbols[index - 1] + symbols[index], _NEG_INF
                )
            if index < len(priorities):
                priorities[index] = get_priority(
                    symbols[index] + symbols[index + 1], _NEG_INF
                )
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


class _Memo(dict):
    """A dictionary that computes and caches missing values from their keys."""

    def __init__(self, compute: Callable[[str], Any]):
        self.compute = compute

    def __missing__(self, key: str) -> Any:
        value = self[key] = self.compute(key)
        return value
