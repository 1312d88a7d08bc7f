"""Minimum match lengths for duplicate substring detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Window:
    """The shortest substring at a given offset that spans either `width` bytes or `words` words.

    Words are delimited by ASCII whitespace, and partial words count. A window's end therefore
    depends only on its own bytes, and end offsets never decrease as the start offset increases.
    """

    width: int
    words: int | None = None

    @property
    def least_bytes(self) -> int:
        return min(self.width, 2 * self.words - 1) if self.words else self.width

    def ends(self, data: bytes | memoryview) -> np.ndarray:
        """Return the end offset of the window at each byte, beyond the data if it doesn't fit."""
        width_ends = np.arange(self.width, self.width + len(data))
        if not self.words:
            return width_ends
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
        gaps = np.diff(word_starts, prepend=0, append=len(data))
        next_word = np.repeat(np.arange(gaps.size), gaps)
        cutoffs = np.append(word_starts + 1, len(data) + self.width)
        return np.minimum(
            width_ends,
            cutoffs.take(next_word + is_space + (self.words - 2), mode="clip"),
        )
