"""Token counts by byte-pair merging, without producing token ids.

A pre-token starts as one symbol per byte.  The adjacent pair with the lowest
merge rank (the leftmost one on ties) is merged until no pair has a rank; each
merge removes one symbol, so the count is the number of bytes minus the
number of merges.  Candidate pairs wait in a heap and the symbols form a
linked list, which keeps even a very long pre-token at O(n log n).
"""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cinerank.llm.words import ChunkMemo, Shared, small, spaced_chunks

# The split pattern of byte-level tokenizers.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of a text under the merges of a tokenizer file's JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer file is needed")
        symbols = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[symbols[left] << 32 | symbols[right]] = rank
            self.merged.append(symbols.setdefault(left + right, 256 + rank))
        self.added = [token["content"] for token in spec["added_tokens"]]
        self.prepare()

    def prepare(self):
        self.pattern = regex.compile(PRETOKENS)
        self.special = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.memo = ChunkMemo(self.count_chunk)
        self.pretoken_memo = ChunkMemo(self.count_pretoken)

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("ranks", "merged", "added")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.prepare()

    def count(self, text: str) -> int:
        return sum(map(self.memo.__getitem__, spaced_chunks(text)))

    def count_chunk(self, chunk: str) -> int:
        """Tokens of one chunk; an added token inside it counts as one."""
        if self.added and len(parts := self.special.split(chunk)) > 1:
            return len(parts) - 1 + sum(map(self.count_chunk, parts))
        return sum(map(self.pretoken_memo.__getitem__, self.pattern.findall(chunk)))

    def count_pretoken(self, token: str) -> int:
        """Initial symbols minus merges.

        A symbol is a number: its byte, or 256 plus the rank of the first merge
        that made it.  A heap entry holds a pair's rank and position; it is stale
        when the pair at that position has another rank by now.
        """
        symbols = list(token.encode())
        n = len(symbols)
        rank_of = self.ranks.get
        ranks = [rank_of(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return n
        heapq.heapify(heap)
        ranks.append(None)
        after = [*range(1, n), -1]
        before = [*range(-1, n - 1)]
        merges = 0
        while heap:
            entry = heapq.heappop(heap)
            i = entry & 0xFFFFFFFF
            if ranks[i] != entry >> 32:
                continue
            merges += 1
            j = after[i]
            k = after[i] = after[j]
            merged = symbols[i] = self.merged[ranks[i]]
            ranks[i] = ranks[j] = None
            if k >= 0:
                before[k] = i
                rank = ranks[i] = rank_of(merged << 32 | symbols[k])
                if rank is not None:
                    heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks[h] = rank_of(symbols[h] << 32 | merged)
                if rank is not None:
                    heapq.heappush(heap, rank << 32 | h)
        return n - merges


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document's whole text.

    ``tokenizer_json`` is the content of a byte-level tokenizer file.  Counts
    equal the tokenizer's own without begin or end tokens; its special strings
    inside a text count as one token each.  A null text counts as empty (zero
    bytes, zero tokens); repeated rows and ids give repeated results.  Rows
    never leave their partition.
    """
    counter = Shared(docs.sparkSession, MergeCounter(tokenizer_json))

    def count(batches):
        count_text = counter.value.count
        for batch in small(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [count_text(text) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
