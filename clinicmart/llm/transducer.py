"""A BPE tokenizer compiled into a deterministic transducer that reads code points and emits token counts.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A state therefore only needs to track the partial token matches and the token
preceding each. The state space is finite but too large to enumerate, so each transition is compiled on first use, as in
a lazy DFA regex engine.
"""

import functools
import math
from array import array

import numpy as np
from tokenizers import Tokenizer

from clinicmart.llm.vocabulary import BYTE_ALPHABET, CONTRACTIONS
from clinicmart.llm.words import GOLDEN_GAMMA

START_STATE = 0

# Character class at the end of the input so far. The other modes are contraction prefixes that are still unresolved.
_BETWEEN = "between"
_LETTERS = "letters"
_OTHERS = "others"
_NUMBER = "number"
_CONTRACTION_PREFIXES = sorted(
    {
        contraction[:end]
        for contraction in CONTRACTIONS
        for end in range(1, len(contraction))
    }
)
_MODES = (_BETWEEN, _LETTERS, _OTHERS, *_CONTRACTION_PREFIXES)

_NO_TOKEN = -1
_ROOT = 0
_CODE_POINT_BITS = 21
_EMPTY_SLOT = -1

# A partial token match: (node in the token trie, previous token, number of preceding tokens).
Thread = tuple[int, int, int]
# (mode, number of tokens left to emit if the pre-token ends here, active threads).
State = tuple[str, int, list[Thread]]
_INITIAL_STATE: State = (_BETWEEN, 0, [(_ROOT, _NO_TOKEN, 0)])


class _MergeRules:
    """A check for which tokens can be adjacent under the BPE merge rules, and a trie of all reachable tokens."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._origin = {
            vocab[left + right]: (rank, vocab[left], vocab[right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.can_follow = functools.lru_cache(maxsize=1 << 18)(self._stay_apart)

        reachable = set(vocab.values()) - set(self._origin)
        for token_id, (rank, left, right) in self._origin.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token_id)
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
        self.children: dict[int, int] = {}
        self.inner: dict[int, int] = {}
        self.final: dict[int, int] = {}
        for token, token_id in vocab.items():
            chars = token.removesuffix(suffix)
            if token_id in reachable and (token_id in self._origin or len(chars) == 1):
                node = _ROOT
                for char in chars:
                    node = self.children.setdefault(
                        node << 8 | char_to_byte[char], len(self.children) + 1
                    )
                (self.inner if chars == token else self.final)[node] = token_id

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the token boundary, undoing merges latest first."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origin.get(left, (-1, left, left))
            right_rank, right_start, _ = self._origin.get(right, (-1, right, right))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Merges apply left to right, so the same rule would match at the boundary before forming this token.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


class Transducer:
    """A lazily compiled transducer. Transitions are cached in an open-addressing hash table for vectorized lookup."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._tokenizer = tokenizer
        self._merges = _MergeRules(model)
        self._lower = functools.lru_cache(maxsize=1 << 16)(
            tokenizer.normalizer[2].normalize_str
        )
        self._kind = functools.lru_cache(maxsize=1 << 16)(self._classify)
        self.forget()

    def forget(self) -> None:
        """Clear all cached states and transitions. This invalidates existing state ids."""
        self._numbers: dict[bytes, int] = {}
        self._states: list[bytes] = []
        self._table = np.full((1 << 12, 2), _EMPTY_SLOT, np.int64)
        self.transitions = 0
        self._number(_INITIAL_STATE)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point. Return the next states and the number of tokens each emitted."""
        keys = states << _CODE_POINT_BITS | code_points
        entries = self._table.take(self._home(keys), axis=0)
        probe_misses = np.flatnonzero(entries[:, 0] != keys)
        if len(probe_misses):
            entries[probe_misses] = self._table[self._slots(keys[probe_misses])]
            cache_misses = probe_misses[entries[probe_misses, 0] == _EMPTY_SLOT]
            if len(cache_misses):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.column_stack(
                    [new_keys, [self._compile(key) for key in new_keys.tolist()]]
                )
                entries[cache_misses] = compiled[inverse]
                self._store(compiled)
        return entries[:, 1] >> 16, entries[:, 1] & 0xFFFF

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_GAMMA)
            >> np.uint64(65 - len(self._table).bit_length())
        ).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._table[slots[pending], 0]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots

    def _store(self, entries: np.ndarray) -> None:
        self.transitions += len(entries)
        if 2 * self.transitions > len(self._table):
            entries = np.concatenate(
                [entries, self._table[self._table[:, 0] != _EMPTY_SLOT]]
            )
            self._table = np.full(
                (2 << self.transitions.bit_length(), 2), _EMPTY_SLOT, np.int64
            )
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0].copy()), return_index=True
            )
            self._table[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def _number(self, state: State) -> int:
        mode, pending_count, threads = state
        packed = array("i", sum(threads, (_MODES.index(mode), pending_count))).tobytes()
        state_id = self._numbers.setdefault(packed, len(self._states))
        if state_id == len(self._states):
            self._states.append(packed)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        mode, pending_count, *flat_threads = array("i", self._states[state_id])
        state = (
            _MODES[mode],
            pending_count,
            list(zip(flat_threads[0::3], flat_threads[1::3], flat_threads[2::3])),
        )
        state, emitted = self._read(state, self._lower(chr(code_point)))
        return self._number(state) << 16 | emitted

    def _classify(self, char: str) -> str:
        """Classify a character using the pre-tokenizer, whose Unicode tables may differ from Python's."""

        def count_pre_tokens(text: str) -> int:
            return len(self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

        if count_pre_tokens(char * 2) != 1:
            return _NUMBER if count_pre_tokens(char) else _BETWEEN
        return _LETTERS if count_pre_tokens("a" + char) == 1 else _OTHERS

    def _read(self, state: State, text: str) -> tuple[State, int]:
        """Split ``text`` into pre-tokens as the tokenizer's regex does, and advance the threads over them."""
        total = 0
        for char in text:
            mode, pending_count, _ = state
            char_class, emitted = self._kind(char), 0
            if mode + char in CONTRACTIONS:
                state, emitted = self._whole_piece(mode + char)
            elif mode + char in _CONTRACTION_PREFIXES:
                state = (mode + char, 0, [])
            elif mode in _CONTRACTION_PREFIXES:
                state, apostrophe_emitted = self._extend(
                    _INITIAL_STATE, _OTHERS, mode[0]
                )
                state, emitted = self._read(state, mode[1:] + char)
                total += apostrophe_emitted
            elif char_class == mode != _BETWEEN:
                state, emitted = self._extend(state, char_class, char)
            else:
                total += pending_count
                if char_class == _BETWEEN:
                    state = _INITIAL_STATE
                elif char in _CONTRACTION_PREFIXES:
                    state = (char, 0, [])
                else:
                    state, emitted = (
                        self._whole_piece(char)
                        if char_class == _NUMBER
                        else self._extend(_INITIAL_STATE, char_class, char)
                    )
            total += emitted
        return state, total

    def _whole_piece(self, pre_token: str) -> tuple[State, int]:
        (_, pending_count, _), emitted = self._extend(
            _INITIAL_STATE, _BETWEEN, pre_token
        )
        return _INITIAL_STATE, emitted + pending_count

    def _extend(self, state: State, mode: str, text: str) -> tuple[State, int]:
        """Append ``text`` to the current pre-token and emit the guaranteed token count, the minimum across threads."""
        merges, (_, pending_count, threads) = self._merges, state
        for byte in text.encode():
            active_threads = []
            for node, prev_token, count in threads:
                if (node := merges.children.get(node << 8 | byte)) is not None:
                    active_threads.append((node, prev_token, count))
                    # Exactly one thread matches the last token if the pre-token continues, and one if it ends here.
                    if node in merges.inner and merges.can_follow(
                        prev_token, merges.inner[node]
                    ):
                        new_thread = (_ROOT, merges.inner[node], count + 1)
                    if node in merges.final and merges.can_follow(
                        prev_token, merges.final[node]
                    ):
                        pending_count = count + 1
            threads = [*active_threads, new_thread]
        emitted = min([count for _, _, count in threads])
        return (
            mode,
            pending_count - emitted,
            [
                (node, prev_token, count - emitted)
                for node, prev_token, count in threads
            ],
        ), emitted
