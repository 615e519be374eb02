"""Words of long texts, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 22


def word_pieces(data: bytes) -> Iterator[list[bytes]]:
    """Words between blanks (space, tab to carriage return), in lists of about ``PIECE_BYTES``.

    A text of any length so needs little memory besides its own.
    """
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
