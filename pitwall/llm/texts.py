"""Small helpers for the Arrow batches that Spark hands to Python."""

from __future__ import annotations

import pyarrow as pa

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: As LOWER, and turns every ASCII byte that is neither a digit nor a letter into a space.
WORDS = bytes(LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's strings as UTF-8 bytes."""
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


class Remembered(dict):
    """What a worker has learned about words, forgotten when its keys and values pass ``most_bytes``.

    Texts without spaces make long words, so the bound is on bytes, not on the
    number of words.
    """

    #: What Python keeps beside the characters of a key and its values.
    OVERHEAD = 300

    def __init__(self, most_bytes: int = 192 << 20):
        super().__init__()
        self.most_bytes, self.bytes = most_bytes, 0

    def make_room(self) -> None:
        """Forget everything if the bound is passed; called between blocks of texts."""
        if self.bytes > self.most_bytes:
            self.clear()
            self.bytes = 0

    def learn(self, keys: list, values: list) -> None:
        """Remember the values of new keys."""
        self.update(zip(keys, values))
        self.bytes += self.OVERHEAD * len(keys) + 2 * sum(map(len, keys)) + sum(map(_size, values))


def _size(value) -> int:
    return len(value) if isinstance(value, bytes) else 0
