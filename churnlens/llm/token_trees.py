"""Token counts that survive edits.

Each document keeps a tree of token counts: leaves stand for stretches of a few
pre-tokens, inner nodes for the sums below them.  An edit re-encodes only the
leaves that it touches, with the context that can still change how they split,
and updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from churnlens.llm.worker import slices, worker_cache

# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\t-\r \x85\xa0  -     　"
# Groups of pre-tokens: PATTERN never joins characters of two groups.
GROUP = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
LEAF_GROUPS = 32
# Groups remembered by a worker; longer ones are counted anew each time, which bounds the memory.
MEMO_GROUPS, MEMO_CHARS = 600_000, 48
CHUNK_BYTES = 4_000_000


class Counter(dict):
    """Tokens per group of pre-tokens, remembered up to a bound."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encode = tiktoken.Encoding("counted", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs}).encode_ordinary

    def __missing__(self, group: str) -> int:
        n = len(self.encode(group))
        if len(group) <= MEMO_CHARS:
            if len(self) >= MEMO_GROUPS:
                self.clear()
            self[group] = n
        return n


class TokenTree:
    """Sums of characters and tokens over a document's leaves, as heaps of ``2 * width`` nodes."""

    def __init__(self, chars, tokens):
        self.leaves = len(chars)
        self.width = 1 << max(0, self.leaves - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.chars[self.width:self.width + self.leaves] = chars
        self.tokens[self.width:self.width + self.leaves] = tokens
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        groups = GROUP.findall(text)
        cuts = range(0, len(groups), LEAF_GROUPS)
        sizes, counts = list(map(len, groups)), list(map(counter.__getitem__, groups))
        return cls([sum(sizes[i:i + LEAF_GROUPS]) for i in cuts] or [0],
                   [sum(counts[i:i + LEAF_GROUPS]) for i in cuts] or [0])

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        i = self.width + leaf
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def _find(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character offset, and the leaf's own offset."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if offset >= start + self.chars[i]:
                start += self.chars[i]
                i += 1
        return i - self.width, start

    @property
    def total(self) -> int:
        return self.tokens[1]

    def edit(self, text: str, start: int, end: int, replacement: str, counter: Counter) -> tuple[str, int]:
        """Replace ``text[start:end]``; return the new text and how many characters were encoded anew."""
        size = self.chars[1]
        # A split looks at most two characters ahead.
        first, begin = self._find(min(max(0, start - 2), max(0, size - 1)))
        new = text[:start] + replacement + text[end:]
        shift, changed = len(replacement) - (end - start), start + len(replacement)
        last, stop = first, begin + self.chars[self.width + first]
        at, tokens = begin, 0
        while at < len(new):
            match = GROUP.match(new, at)
            at, tokens = match.end(), tokens + counter[match[0]]
            if at >= changed:
                while stop + shift < at and last < self.leaves - 1:
                    last += 1
                    stop += self.chars[self.width + last]
                if stop >= end and stop + shift == at:
                    break
        else:
            last = self.leaves - 1
        self._set(first, at - begin, tokens)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        return new, at - begin


def _counter(ranks: bytes) -> Counter:
    cache = worker_cache()
    if cache.get("token_ranks") != ranks:
        cache["token_ranks"], cache["token_counter"] = ranks, Counter(ranks)
    return cache["token_counter"]


def count_tokens(documents: DataFrame, rank_file: str, edits: Callable | None = None) -> DataFrame:
    """Count the tokens of every whole text, before and after edits.

    ``edits`` maps a text to (start, end, replacement) triples that do not
    overlap.  Returns ``doc_id``; ``n_tokens``; ``n_tokens_edited``;
    ``n_encoded_again``, the characters whose tokens the edits made it count
    anew; and the edited document's tree as ``leaf_chars`` and ``leaf_tokens``,
    from which ``TokenTree`` continues.  Null and empty texts have no tokens.
    ``rank_file`` (token and rank per line) is read on the driver.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches):
        counter = _counter(ranks)
        for batch in batches:
            for a, b in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), CHUNK_BYTES):
                before, after, again, chars, tokens = [], [], [], [], []
                for text in batch.column(1)[a:b].to_pylist():
                    tree = TokenTree.of(text or "", counter)
                    before.append(tree.total)
                    work = 0
                    for start, end, replacement in sorted(edits(text) if edits and text else [], reverse=True):
                        text, n = tree.edit(text, start, end, replacement, counter)
                        work += n
                    after.append(tree.total)
                    again.append(work)
                    chars.append(np.array(tree.chars[tree.width:tree.width + tree.leaves], np.int32))
                    tokens.append(np.array(tree.tokens[tree.width:tree.width + tree.leaves], np.int32))
                yield pa.record_batch([
                    batch.column(0)[a:b], *[pa.array(c, pa.int64()) for c in (before, after, again)],
                    *[pa.array(c, pa.list_(pa.int32())) for c in (chars, tokens)]],
                    ["doc_id", "n_tokens", "n_tokens_edited", "n_encoded_again", "leaf_chars", "leaf_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_tokens_edited long, n_encoded_again long, "
             "leaf_chars array<int>, leaf_tokens array<int>")
