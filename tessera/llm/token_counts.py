"""Exact token counts at every prefix of a text.

A prefix of k characters has as many tokens as the finished chunks before its
last one, plus those of the part of the last chunk that it holds. Both terms
are filled in from left to right: finished chunks by a running sum, parts from
a table of chunk prefixes that each worker builds once per distinct chunk.
With the counts stored, "how many tokens has this prefix" and "how much text
fits the budget" are lookups that never encode again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.encoding import ChunkEncoder, shared_encoder, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
BATCH_CHARS = 4_000_000  # characters whose counts are held at once
CACHE_ENTRIES = 2_500_000  # chunks and chunk prefixes whose counts a worker keeps


class PrefixCounter:
    """Token counts of all prefixes of a text, for a tokenizer that splits at white space."""

    def __init__(self, encoder: ChunkEncoder, entries: int = CACHE_ENTRIES):
        self._encoder, self._entries = encoder, entries
        self._count: dict[str, int] = {}  # tokens of the beginning of a word
        self._table: dict[str, bytes] = {}  # tokens of each beginning of a chunk, the empty one first

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array of len(text) + 1 counts: entry k is for its first k characters."""
        if len(self._count) + len(self._table) > self._entries:
            self._count, self._table = {}, {}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self._table))
        return [self._join(chunks) for chunks in split]

    def _join(self, chunks: list[str]) -> np.ndarray:
        """Running sums over finished chunks, plus the counts inside each chunk.

        A chunk's empty prefix stands for the blank before it, so the joined
        tables have exactly one entry for each prefix of the text.
        """
        parts = np.frombuffer(b"".join(map(self._table.__getitem__, chunks)), np.int32)
        sizes = np.fromiter(map(len, chunks), int, len(chunks)) + 1
        finished = np.cumsum(parts[np.cumsum(sizes) - 1], dtype=np.int32)
        finished[1:] = finished[:-1].copy()
        finished[0] = 0
        return parts + np.repeat(finished, sizes)

    def _learn(self, chunks: set[str]) -> None:
        words, other = self._encoder.split_plain(chunks)
        # A cut inside a contraction such as 're changes how it splits, so those chunks count as a whole.
        other += [chunk for chunk, parts in words.items() if "'" in chunk]
        parts = set(chain.from_iterable(words.values()))
        prefixes = dict(zip(parts, map(list, map(accumulate, parts))))
        new = list(set(chain.from_iterable(prefixes.values())).difference(self._count))
        self._count.update(zip(new, self._encoder.count_words(new)))
        count = self._count.__getitem__
        part = {word: list(map(count, begun)) for word, begun in prefixes.items()}
        for chunk, found in words.items():
            table = [0]
            for word in found:
                done = table[-1]
                table += [done + n for n in part[word]] if done else part[word]
            self._table[chunk] = array("i", table).tobytes()
        for chunk in other:
            lengths = (len(ids) // 4 for ids in self._encoder.encode(list(accumulate(chunk))))
            self._table[chunk] = array("i", [0, *lengths]).tobytes()


@lru_cache(maxsize=4)
def _shared_counter(path: str) -> PrefixCounter:
    return PrefixCounter(shared_encoder(path))


def count_prefixes(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "prefix_tokens") -> DataFrame:
    """Add ``out``: an array whose entry k is the token count of the text's first k characters.

    The tokenizer file must be one that drops white space and never merges
    across it. Null texts count as empty and get [0]; other columns, null or
    repeated rows included, pass unchanged. A column named ``out`` is replaced.
    """
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False))])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            ends = np.cumsum(np.fromiter(map(len, texts), int, len(texts)))
            cuts = np.flatnonzero(np.diff(ends // BATCH_CHARS, prepend=0))
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                if a < b:
                    found = counter.counts(texts[a:b])
                    at = np.cumsum([0, *map(len, found)])
                    lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, lists], names)

    return docs.mapInArrow(run, schema)


def tokens_of(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1)


def tokens_before(counts: Column, characters: Column) -> Column:
    """Tokens of the text's first ``characters`` characters, or of all if it has fewer."""
    return F.element_at(counts, F.least(characters + 1, F.size(counts)).cast("int"))


def characters_within(counts: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    fitting = F.filter(F.sequence(F.size(counts) - 1, F.lit(0), F.lit(-1)), lambda k: F.get(counts, k) <= budget)
    return F.get(fitting, F.lit(0))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    counts = count_prefixes(docs, tokenizer_path(TOKENIZER))
    n_tokens = tokens_of(F.col("prefix_tokens")).cast("bigint")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counts.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"),
                         (n_tokens > TOKEN_LIMIT).alias("over_limit"))
