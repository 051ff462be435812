"""BPE encoding by backtracking search over compatible tokens instead of applying merges.

A token sequence is the encoding of a text if and only if every adjacent pair re-encodes to the same
two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore
picks the longest token compatible with the previous one and backtracks at a dead end. Only one
token sequence can reach any given position, so failed positions are never retried and the running
time is linear in the length of the text.
"""

import math
from collections import deque
from itertools import pairwise, starmap
from typing import NamedTuple

import ahocorasick

from halfstar.llm.piece_model import BYTE, NORMAL, PieceModel

_NO_MERGE = math.inf


class _Token(NamedTuple):
    """A vocabulary piece, or an out-of-vocabulary character encoded with byte fallback.

    ``history`` has one entry per merge state, from characters to final token: the first symbol, the
    last symbol and the cost of the next merge. ``shorter`` is the longest proper prefix token.
    """

    length: int
    ids: tuple[int, ...]
    history: tuple[tuple[str, str, float], ...]
    shorter: "_Token | None"


class BacktrackingEncoder:
    """Encoder equivalent to applying BPE merges by score, with ties broken leftmost first."""

    def __init__(self, model: PieceModel) -> None:
        piece_ids = {}
        self._costs = {}
        self._byte_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == NORMAL:
                text = model.surface(piece).decode()
                piece_ids[text], self._costs[text] = piece_id, -piece.score
            elif piece.kind == BYTE:
                self._byte_ids[model.surface(piece)[0]] = piece_id

        tokens = {" ": self._spelled(" ")}
        for text in sorted(piece_ids, key=len):
            history = self._history(text)
            # Skip unreachable pieces, whose characters don't merge back into the piece itself.
            if history[-1][0] == text:
                prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
                prefix_token = next((tokens[p] for p in prefixes if p in tokens), None)
                if prefix_token is None and len(text) > 1:
                    prefix_token = self._spelled(text[0])
                tokens[text] = _Token(
                    len(text), (piece_ids[text],), history, prefix_token
                )
        self._tokens = list(tokens.values())

        # Match on reversed text, so the first match at a position is the longest starting there.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_index, text in enumerate(tokens):
            self._automaton.add_word(text[::-1], token_index)
        self._automaton.make_automaton()

    def _history(self, text: str) -> tuple[tuple[str, str, float], ...]:
        symbols, steps = list(text), []
        while True:
            costs = [
                self._costs.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            min_cost = min(costs, default=_NO_MERGE)
            steps.append((symbols[0], symbols[-1], min_cost))
            if min_cost == _NO_MERGE:
                return tuple(steps)
            index = costs.index(min_cost)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _spelled(self, character: str) -> _Token:
        ids = tuple(self._byte_ids[byte] for byte in character.encode())
        return _Token(1, ids, ((character, character, _NO_MERGE),), None)

    def _compatible(self, left: _Token, right: _Token) -> bool:
        """Check that no merge crosses the token boundary when the pair is re-encoded."""
        costs = self._costs
        left_steps = iter(left.history)
        right_steps = iter(right.history)
        _, left_symbol, left_cost = next(left_steps)
        right_symbol, _, right_cost = next(right_steps)
        while True:
            boundary_cost = costs.get(left_symbol + right_symbol, _NO_MERGE)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if right_cost < left_cost:
                right_symbol, _, right_cost = next(right_steps)
            elif left_cost < _NO_MERGE:
                _, left_symbol, left_cost = next(left_steps)
            else:
                return True

    def __call__(self, text: str) -> list[int]:
        """Return the token ids of ``text``, which must use literal (unescaped) spaces."""
        # Positions index the reversed text: the number of characters after a token's first one.
        longest_match: dict[int, int] = {}
        deque(
            starmap(longest_match.setdefault, self._automaton.iter(text[::-1])),
            maxlen=0,
        )
        failed_bitset = bytearray(len(text) // 8 + 1)
        stack: list[_Token] = []
        position = len(text) - 1
        while position >= 0:
            token_index = longest_match.get(position)
            token = (
                self._spelled(text[~position])
                if token_index is None
                else self._tokens[token_index]
            )
            while True:
                end = position - token.length
                has_failed = end >= 0 and failed_bitset[end >> 3] >> (end & 7) & 1
                if not has_failed and (not stack or self._compatible(stack[-1], token)):
                    break
                while token.shorter is None:
                    failed_bitset[position >> 3] |= 1 << (position & 7)
                    token = stack.pop()
                    position += token.length
                token = token.shorter
            stack.append(token)
            position = end
        return [piece_id for token in stack for piece_id in token.ids]
