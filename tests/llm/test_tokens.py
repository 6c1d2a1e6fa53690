import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from cinerank.llm import packing, tokens
from cinerank.llm.jobs import packed_sequences, tokenizer_json
from cinerank.llm.words import read_documents, spaced_chunks
from tests.llm import brute

# White space of all kinds, marks, digits, letters and a special string.
ALPHABET = [*"  \n\t\r\x0b\x0c\x1c\x85\xa0　aZ'sé1٣²!._漢😀́", "<|endoftext|>", "'ll", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def odd_texts(n, longest=16):
    rng = random.Random(1)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(longest))) for _ in range(n)]
    return [None, "", "a" * 5000, " " * 300, *texts]


def test_chunks_join_to_the_text():
    for text in odd_texts(2000):
        assert "".join(spaced_chunks(text or "")) == (text or "")


def test_counts_equal_the_tokenizers(spark, tokenizer):
    texts = odd_texts(3000)
    found = tokens.count_tokens(brute.table(spark, texts), tokenizer_json(), limit=10).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 10), repr(text)


@pytest.mark.parametrize("block_tokens", [10 ** 6, 3000])
def test_packed_pieces_give_back_every_document(spark, tokenizer, block_tokens):
    rows = brute.corpus(6) + [(3, "again and again"), (None, "no id")]
    docs = brute.table(spark, rows, sources=("big", "big", "small", None))
    pieces = packing.pack(docs, tokenizer_json(), length=256, piece=32, block_tokens=block_tokens).collect()
    streams = {}
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        streams.setdefault((doc_id, len(ids)), []).append(ids)
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault((p.doc_id, p.doc_tokens), []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_document.keys() == streams.keys()
    for key, found in by_document.items():
        ids = streams[key][0]
        at = 0
        for p in sorted(found, key=lambda p: p.start):
            assert p.start == at and p.length > 0
            at += p.length
            part = b"".join(i.to_bytes(4, "little") for i in ids[p.start:at])
            assert p.ids == part
        assert at == len(ids)
    short = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
        short += at < 256
    assert short <= len({s >> 32 for s in by_sequence})


def test_sequences_can_be_built_from_the_pieces(spark, tokenizer, tmp_path):
    texts = ["one fish two fish", "red fish", "blue fish and an old fish"]
    brute.table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = read_documents(spark, str(tmp_path))
    pieces = sorted(packing.pack(docs, tokenizer_json(), length=8).collect(), key=lambda p: (p.sequence_id, p.offset))
    ids = array("I", b"".join(p.ids for p in pieces)).tolist()
    assert tokenizer.decode(ids, skip_special_tokens=False).split(tokenizer.id_to_token(0)) == [*texts, ""]
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in packed_sequences(spark, str(tmp_path)).collect()}
    whole = {d: b"".join(p.ids for p in pieces if p.doc_id == d) for d in range(3)}
    assert sums == {(d, 0): zlib.crc32(part) for d, part in whole.items()}


def test_sequences_follow_the_mixture(spark):
    rng = random.Random(2)
    docs = brute.table(spark, [brute.prose(rng, 300) for _ in range(120)], sources=("a", "a", "a", "b"))
    pieces = packing.pack(docs, tokenizer_json(), length=512, piece=64).collect()
    share = {}
    for p in pieces:
        share.setdefault(p.sequence_id, {}).setdefault(p.source, 0)
        share[p.sequence_id][p.source] += p.length
    full = [s for s in sorted(share) if sum(share[s].values()) == 512][:-8]
    assert len(full) > 50
    assert all(abs(share[s].get("b", 0) / 512 - 0.25) < 0.27 for s in full)
    # what one sequence owes the next ones give back
    for at in range(0, len(full) - 8, 8):
        assert abs(sum(share[s].get("b", 0) for s in full[at:at + 8]) / 512 / 8 - 0.25) < 0.05


def test_many_blocks_keep_the_mixture(spark):
    """A hundred blocks and sources of very different size: every full sequence is near the target."""
    rng = random.Random(3)
    sources = [*["a"] * 12, *["b"] * 5, *["c"] * 2, "d"]
    docs = brute.table(spark, [brute.prose(rng, rng.randrange(20, 900)) for _ in range(900)], sources)
    pieces = packing.pack(docs, tokenizer_json(), length=1024, piece=64, block_tokens=8192).collect()
    total, share = {}, {}
    for p in pieces:
        total[p.source] = total.get(p.source, 0) + p.length
        share.setdefault(p.sequence_id, {}).setdefault(p.source, 0)
        share[p.sequence_id][p.source] += p.length
    assert len({s >> 32 for s in share}) >= 100
    full = [s for s in share.values() if sum(s.values()) == 1024]
    for source, n in total.items():
        target = n / sum(total.values())
        far = [s for s in full if abs(s.get(source, 0) / 1024 - target) > 0.15]
        assert len(far) < 0.02 * len(full), (source, target, len(far), len(full))


def test_a_million_spaces_and_two_million_line_breaks(spark, tokenizer):
    docs = brute.table(spark, [" " * 1_000_000, "\n" * 2_000_000])
    sizes = {p.doc_id: p.doc_tokens for p in packing.pack(docs, tokenizer_json()).collect()}
    assert sizes == {0: len(tokenizer.encode(" " * 1_000_000).ids) + 1, 1: len(tokenizer.encode("\n" * 2_000_000).ids) + 1}


def test_given_mixture_and_empty_table(spark):
    rng = random.Random(2)
    docs = brute.table(spark, [brute.prose(rng, 300) for _ in range(40)], sources=("a", "b"))
    pieces = packing.pack(docs, tokenizer_json(), mixture={"a": 3, "b": 1}).collect()
    first = sum(p.length for p in pieces if p.source == "a" and p.sequence_id & 0xFFFFFFFF < 8)
    assert abs(first / 8 / 1024 - 0.75) < 0.06
    assert packing.pack(docs.limit(0), tokenizer_json()).count() == 0
    assert tokens.count_tokens(docs.limit(0), tokenizer_json()).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_json(os.environ["TOKENIZER_DIR"]) == tokenizer_json()
