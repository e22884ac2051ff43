from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import integer_blocks, token_files
from tessera.llm.encoding import tokenizer_path


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2 ** 32 - 1)), max_size=1300), st.integers(0, 1300), st.integers(0, 1300))
def test_block_coding_round_trip(values, start, stop):
    data = integer_blocks.encode(np.array(values, "<u4"))
    assert integer_blocks.length(data) == len(values)
    assert integer_blocks.decode(data).tolist() == values
    assert integer_blocks.decode(data, start, stop).tolist() == values[start:stop]


def test_outliers_do_not_widen_a_block():
    values = np.full(512, 1000, "<u4")
    values[::100] = 2 ** 31
    assert len(integer_blocks.encode(values)) < 100


def test_other_bytes_are_refused():
    with pytest.raises(ValueError):
        integer_blocks.decode(bytes(40))


def test_files_hold_all_documents_in_order(spark, documents, odd_texts, scratch):
    rows = [(i, t, "en", "web") for i, t in enumerate([*odd_texts, *[f"text number {i} #" for i in range(50)]])]
    docs = documents([*rows[::-1], (None, "no id", "en", "web"), rows[9]])
    written = token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_path(token_files.TOKENIZER))
    found = sorted(token_files.read_token_files(written, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_path(token_files.TOKENIZER))
    by_id, start = {None: "no id"} | {r[0]: r[1] for r in rows}, 0
    assert [r.doc_id for r in found] == [None, *sorted([r[0] for r in rows] + [9])]
    for r in found:
        want = library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    none = token_files.write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_path(token_files.TOKENIZER))
    assert token_files.read_token_files(none, f"{scratch}/none").count() == 0
