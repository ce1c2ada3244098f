import random
import zlib
from collections import Counter

import numpy as np
import pytest

from liftrank.llm.bpe import ByteBpe
from liftrank.llm.packing import pack_documents, pack_pieces, shortest_pack_first


def places_of(slots):
    """(length, rank) -> (sequence, offset) for every piece the plan places."""
    found = {}
    for s in slots:
        for k in range(s.copies):
            assert (s.length, s.first_rank + k) not in found
            found[s.length, s.first_rank + k] = (s.first_sequence + k, s.offset)
    return found


def assert_gapless(pieces, capacity):
    by_sequence = {}
    for sequence, offset, length in pieces:
        by_sequence.setdefault(sequence, []).append((offset, length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    histogram = Counter(rng.randint(1, 64) if seed % 2 else 1 + int(rng.expovariate(0.1)) % 64 for _ in range(3_000))
    found = places_of(shortest_pack_first(histogram, 64))
    assert set(found) == {(n, r) for n, count in histogram.items() for r in range(count)}
    used = assert_gapless([(s, o, n) for (n, _), (s, o) in found.items()], 64)
    assert used * 64 <= 1.02 * sum(n * c for n, c in histogram.items()) + 64


def test_one_length_fills_sequences():
    assert len({s for s, _ in places_of(shortest_pack_first({10: 102}, 64)).values()}) == 17
    assert shortest_pack_first({}, 64) == []


def test_pieces_hold_every_id_once(spark):
    # Made-up documents: null, empty, repeated, and one longer than several sequences.
    texts = [None, "", "one two three", "one two three", "word " * 900, "ß" * 200]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs, capacity=128).collect()
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 128)
    for doc, text in enumerate(texts):
        ids = np.array([*ByteBpe().encode(text or ""), 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)


def test_hot_length_is_ranked_in_shares(spark, monkeypatch):
    monkeypatch.setattr("liftrank.llm.packing.RANK_ROWS", 100)
    pieces = spark.range(2_000).selectExpr("id as doc_id", "0L as start", "if(id % 3 = 0, id % 64 + 1, 7L) as length").checkpoint()
    rows = pack_pieces(pieces, 64).collect()
    assert len(rows) == 2_000
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 64)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
