"""Words of a text: unbroken runs of letters and digits, with everything outside ASCII counted as letters."""

from __future__ import annotations

#: Byte by byte: ASCII letters in lower case, digits and bytes of longer characters as they are, the rest blank.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, as UTF-8; only A-Z are lower-cased. A missing text has none."""
    return (text or "").encode().translate(WORD_BYTES).split()
