"""State that outlives a task in a reused Python worker."""

from __future__ import annotations

import sys
import types


def worker_cache() -> dict:
    """A dictionary shared by all tasks that one Python worker process runs.

    Functions pickled by value get fresh globals in every task, so loaded
    tokenizers and word memos live here instead.  Whoever stores a growing
    value bounds its size.
    """
    name = "churnlens_worker_cache"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def slices(weights, limit: int):
    """Cut ``range(len(weights))`` into runs whose weights add up to about ``limit``.

    A single item above the limit forms a run of its own.
    """
    start, total = 0, 0
    for i, weight in enumerate(weights):
        if total and total + weight > limit:
            yield start, i
            start, total = i, 0
        total += weight
    if start < len(weights):
        yield start, len(weights)
