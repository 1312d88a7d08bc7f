"""Suffix automata for cross-parsing batches of texts against a reference text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Texts are split into chunks of this size, and parsing is vectorized across a batch's chunks.
CHUNK_BYTES = 256
_WARMUP_BYTES = 64
_PADDING, _UNKNOWN, _FIRST_KNOWN = 0, 1, 2


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of the minimal automaton whose paths from state 0 are a text's substrings."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton one byte at a time, in linear time and space."""
        edges = [{}]
        max_lengths = [0]
        suffix_links = [-1]
        last_state = 0
        for byte in text:
            state, new_state = last_state, len(edges)
            edges.append({})
            max_lengths.append(max_lengths[last_state] + 1)
            suffix_links.append(0)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = new_state
                state = suffix_links[state]
            if state >= 0:
                suffix_links[new_state] = next_state = edges[state][byte]
                if max_lengths[next_state] > max_lengths[state] + 1:
                    clone = len(edges)
                    edges.append(edges[next_state].copy())
                    max_lengths.append(max_lengths[state] + 1)
                    suffix_links.append(suffix_links[next_state])
                    suffix_links[next_state] = suffix_links[new_state] = clone
                    while state >= 0 and edges[state][byte] == next_state:
                        edges[state][byte] = clone
                        state = suffix_links[state]
            last_state = new_state
        return cls(
            len(text),
            np.repeat(
                np.arange(len(edges), dtype=np.int32), [len(out) for out in edges]
            ),
            np.array([byte for out in edges for byte in out], np.uint8),
            np.array([target for out in edges for target in out.values()], np.int32),
        )

    def count_phrases(self, chunks: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Count the phrases (longest reference matches) in each text from `split_into_chunks`.

        A byte missing from the reference counts as one phrase, and zero bytes are skipped. Parses
        from different offsets converge quickly, so each chunk's start state is predicted from the
        tail of the previous chunk. Mispredicted chunks are reparsed.
        """
        columns, transitions = self._step_table()
        is_continuation = np.diff(text_ids, prepend=-1, append=-1) == 0
        initial = np.zeros(len(text_ids), np.int32)
        predicted, _ = _parse_chunks_vectorized(
            chunks[-_WARMUP_BYTES:], initial, columns, transitions
        )
        starts = np.roll(predicted, 1) * is_continuation[:-1]
        ends, counts = _parse_chunks_vectorized(chunks, starts, columns, transitions)
        for i in np.flatnonzero(is_continuation[:-1] & (starts != np.roll(ends, 1))):
            while is_continuation[i] and starts[i] != ends[i - 1]:
                starts[i] = ends[i - 1]
                ends[i], counts[i] = _parse_single_chunk(
                    chunks[:, i], starts[i], columns, transitions
                )
                i += 1
        return np.bincount(text_ids, counts)

    def _step_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column lookup and the flattened (state, column) transition table.

        Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = _FIRST_KNOWN + len(alphabet)
        columns = np.full(256, _UNKNOWN, np.int32)
        columns[alphabet], columns[0] = np.arange(_FIRST_KNOWN, width), _PADDING
        num_states = self.targets.max(initial=0) + 1
        is_root_edge = self.sources == 0
        encoded_edges = 2 * width * self.targets + is_root_edge
        restart_row = np.ones(width, np.int32)
        restart_row[columns[self.symbols[is_root_edge]]] = encoded_edges[is_root_edge]
        transitions = np.tile(restart_row, (num_states, 1))
        transitions[self.sources, columns[self.symbols]] = encoded_edges
        transitions[:, _PADDING] = 2 * width * np.arange(num_states)
        return columns, transitions.ravel()


def _parse_chunks_vectorized(
    chunks: np.ndarray, starts: np.ndarray, columns: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's final transition table offset and the number of phrases it starts."""
    offsets = starts.copy()
    phrase_counts = np.zeros_like(starts)
    for symbols in chunks:
        offsets += columns.take(symbols)
        offsets = transitions.take(offsets)
        phrase_counts += offsets & 1
        offsets >>= 1
    return offsets, phrase_counts


def _parse_single_chunk(
    chunk: np.ndarray, start: int, columns: np.ndarray, transitions: np.ndarray
) -> tuple[int, int]:
    """Parse one chunk like `_parse_chunks_vectorized`, without the overhead of array operations."""
    table = memoryview(transitions)
    offset = int(start)
    phrase_count = 0
    for column in columns[chunk].tolist():
        transition = table[offset + column]
        offset = transition >> 1
        phrase_count = phrase_count + (transition & 1)
    return offset, phrase_count


def split_into_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one zero-padded chunk per column, and each chunk's index in `texts`."""
    counts = [-(-len(text) // CHUNK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * CHUNK_BYTES, b"\0") for text, count in zip(texts, counts)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)
    return np.ascontiguousarray(chunks.T), np.repeat(np.arange(len(texts)), counts)
