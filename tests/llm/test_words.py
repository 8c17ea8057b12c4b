"""Text columns in pieces."""

from __future__ import annotations

import pyarrow as pa

from kitfeed.llm import words


def test_memory_goes_back_after_the_last_piece(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(words.pa, "default_memory_pool", Pool)
    batch = pa.record_batch({"text": ["one two", None, "three", ""]})
    parts = words.pieces(batch, "text", 6)
    first = next(parts)
    assert not released
    assert pa.Table.from_batches([first, *parts]).to_pylist() == batch.to_pylist() and released == [True]
