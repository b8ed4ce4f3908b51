"""BPE encoding as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its
own bytes. A nondeterministic transducer could therefore guess each token and validate it against the
previous one. This implementation tracks all candidates at once: a state represents the pending bytes whose
tokens are still ambiguous, and a token is emitted as soon as all candidates agree on it. The required
lookahead depends only on the vocabulary. States and transitions are built lazily.
"""

from itertools import pairwise

# For each pending byte, the last token of the encoding if the input ended at that byte.
State = tuple[int, ...]


class MergeTransducer:
    """BPE encoder over `tokens`, where lower ids merge first. Clears its caches on reaching `max_transitions`."""

    def __init__(self, tokens: list[bytes], max_transitions: int = 600_000):
        self._tokens = tokens
        self._ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._beginnings = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._most_moves = max_transitions
        self._forget()

    @property
    def state_count(self) -> int:
        """The number of cached states."""
        return len(self._states)

    def encode(self, piece: bytes) -> list[int]:
        """Encode one pre-tokenized piece of text as token ids."""
        if piece in self._ids:
            return [self._ids[piece]]
        ids, state_id = [], 0
        for byte in piece:
            state_id, emitted = self._moves.get(state_id + byte) or self._add_move(
                state_id, byte
            )
            ids += emitted
        final_state = self._states[state_id >> 8]
        return ids + self._encoding(final_state, len(final_state))

    def _forget(self) -> None:
        # State ids are multiples of 256, so a state id plus a byte is a unique transition key.
        self._states: list[State] = [()]
        self._numbers: dict[State, int] = {(): 0}
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._neighbours: dict[int, bool] = {}

    def _add_move(self, state_id: int, byte: int) -> tuple[int, tuple[int, ...]]:
        state = self._states[state_id >> 8]
        if len(self._moves) >= self._most_moves:
            self._forget()
        next_state, emitted = self._step(state, byte)
        transition = self._moves[self._number(state) + byte] = (
            self._number(next_state),
            emitted,
        )
        return transition

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states) << 8
            self._states.append(state)
        return self._numbers[state]

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Consume one byte and return the next state and any tokens that are now unambiguous."""
        pending = bytes([*(self._tokens[token_id][-1] for token_id in state), byte])
        state = (*state, self._last_token(state, pending))
        # A future token can only start at the end, or where the remaining bytes are a prefix of some token.
        boundaries = {
            start
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        } | {len(pending)}
        while len(boundaries) > 1:
            rightmost = max(boundaries)
            boundaries.remove(rightmost)
            boundaries.add(rightmost - len(self._tokens[state[rightmost - 1]]))
        resolved_len = boundaries.pop()
        if not resolved_len:
            return state, ()
        next_state: State = ()
        for end in range(resolved_len + 1, len(pending) + 1):
            next_state = (
                *next_state,
                self._last_token(next_state, pending[resolved_len:end]),
            )
        return next_state, tuple(self._encoding(state, resolved_len))

    def _last_token(self, state: State, pending: bytes) -> int:
        """Return the unique token that is a suffix of `pending` and can follow the encoding of the preceding bytes."""
        for start in range(len(pending) - 1):
            token_id = self._ids.get(pending[start:])
            if token_id is not None and self._may_follow(
                state[start - 1] if start else -1, token_id
            ):
                return token_id
        return self._ids[pending[-1:]]

    def _may_follow(self, prev_id: int, token_id: int) -> bool:
        """Return whether BPE over the two tokens' bytes yields the same pair. `prev_id` is -1 for the first token."""
        pair_key = prev_id * len(self._tokens) + token_id
        if pair_key not in self._neighbours:
            expected = [self._tokens[i] for i in (prev_id, token_id) if i >= 0]
            self._neighbours[pair_key] = self._merged(b"".join(expected)) == expected
        return self._neighbours[pair_key]

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        no_rank = len(self._tokens)
        while (
            best := min(
                ranks := [self._ids.get(a + b, no_rank) for a, b in pairwise(parts)],
                default=no_rank,
            )
        ) < no_rank:
            i = ranks.index(best)
            parts[i : i + 2] = [self._tokens[best]]
        return parts

    def _encoding(self, state: State, end: int) -> list[int]:
        """Return the token ids of the first `end` pending bytes, as if the input ended there."""
        ids = []
        while end:
            ids.append(state[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]
