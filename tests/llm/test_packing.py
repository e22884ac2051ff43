from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.encoding import tokenizer_path


@pytest.mark.parametrize("kind", ["mixed", "short", "long", "equal"])
def test_plan_uses_every_piece_once_and_few_sequences(kind):
    rng = random.Random(5)
    draw = {"mixed": lambda: min(200, int(rng.lognormvariate(4, 1)) + 1), "short": lambda: rng.randint(1, 60),
            "long": lambda: rng.randint(101, 200), "equal": lambda: 67}[kind]
    counts = Counter(draw() for _ in range(5000))
    plan = packing.plan_sequences(dict(counts), 200)
    assert all(sum(lengths) <= 200 and times > 0 for lengths, times in plan)
    used = Counter()
    for lengths, times in plan:
        for n in lengths:
            used[n] += times
    assert used == counts
    least = max(-(-sum(n * c for n, c in counts.items()) // 200), sum(c for n, c in counts.items() if n > 100))
    least = 2500 if kind == "equal" else least
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_packed_documents_round_trip(documents, odd_texts):
    texts = [*odd_texts, *[" ".join(f"w{i}" for i in range(n)) for n in range(1, 900, 13)]]
    docs = documents(texts).withColumn("offset", F.lit("clash"))
    docs = docs.union(docs.filter("doc_id = 3"))  # a repeated row is a document of its own
    path = tokenizer_path(packing.TOKENIZER)
    pieces = packing.token_pieces(docs, path, 256).persist()
    rows = packing.pack(pieces, 256).collect()
    library, found, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(found[i])[::2] if i == 3 else sorted(found[i])
        assert np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist() == want
        assert [p[1] for p in own] == list(range(0, len(want), 256))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.packed_pieces(docs.limit(0), path).count() == 0


def test_checksums_match_the_ids(documents):
    row = packing.packed_pieces(documents(["hello world"]), tokenizer_path(packing.TOKENIZER)).first()
    ids = Tokenizer.from_file(tokenizer_path(packing.TOKENIZER)).encode("hello world", add_special_tokens=False).ids + [0]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
