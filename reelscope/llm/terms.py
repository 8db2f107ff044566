"""Lower-cased terms of texts: runs of digits, letters and everything beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Each byte as it counts in a term; those that separate terms become a space.
IN_TERM = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes, part: int = 1 << 20) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text in order, in lists for about ``part`` bytes each.

    Only A-Z are lower-cased. However long a text is, only one part of it is
    held as terms at a time.
    """
    text = text.translate(IN_TERM)
    at = 0
    while at < len(text):
        stop = text.find(b" ", at + part)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].split()
        at = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
