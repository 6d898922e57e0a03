"""A bounded cache for values computed per distinct word inside a task."""

from __future__ import annotations

ENTRY_BYTES = 200  # what Python needs for a key and a value besides their contents


class Memo(dict):
    """Computes missing values on lookup and starts afresh when keys and values take ``limit`` bytes.

    Emptying it changes speed, never results: a dropped value is computed again.
    """

    def __init__(self, compute, limit: int = 48 << 20):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def __missing__(self, key):
        if self.held >= self.limit:
            self.clear()
            self.held = 0
        value = self[key] = self.compute(key)
        self.held += ENTRY_BYTES + len(key) + len(value)
        return value
