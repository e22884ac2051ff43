"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are cut into pieces of at most one sequence. How pieces of which
lengths share a sequence is planned on the histogram of lengths alone: it has
one row per possible length, however many documents there are. The plan puts
longest pieces first and fills each gap with one, two or three pieces whose
lengths add up to it exactly; what no such combination fills goes to the
tightest gap that holds it. Pieces then find their place by their length and
their number within that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.encoding import shared_encoder, tokenizer_path
from tessera.llm.text_statistics import free_name
from tessera.session import materialize

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SEPARATOR = 0  # id after each document
PARTS = 1024  # a length's pieces are numbered in so many parts, so that no task sorts all of them
BATCH_ROWS = 512

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of each document and a separator, cut into pieces of at most ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is a single separator; repeated rows are separate documents.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


class _Stock:
    """How many pieces of each length are left, and which one, two or three of them add up to a gap."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self._stale = True

    def take(self, lengths: Iterable[int], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
            self._stale |= self.left[length] < 4  # a combination may need three of a length

    def _index(self) -> None:
        """Bit s of ``_single``, ``_pair`` is set if one or two pieces left add up to s."""
        self._single = sum(1 << int(n) for n in np.flatnonzero(self.left > 0))
        self._pair = 0
        for n in np.flatnonzero(self.left > 0).tolist():
            others = self._single if self.left[n] > 1 else self._single & ~(1 << n)
            self._pair |= others << n
        self._stale = False

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """The combination of fewest pieces that fills ``gap`` exactly, longest piece first."""
        if self._stale:
            self._index()
        if self._single >> gap & 1:
            return (gap,)
        if self._pair >> gap & 1:
            return self._two(gap)
        for n in np.flatnonzero(self.left[:gap] > 0)[::-1].tolist():
            if 3 * n < gap:
                return None
            if self._pair >> (gap - n) & 1:
                self.left[n] -= 1
                rest = self._two(gap - n)
                self.left[n] += 1
                if rest:
                    return (n, *rest)
        return None

    def _two(self, gap: int) -> tuple[int, int] | None:
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        good = (self.left[a] > 0) & (self.left[gap - a] > (a == gap - a))
        return (int(a[good.argmax()]), gap - int(a[good.argmax()])) if good.any() else None


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences: (lengths of the pieces in one sequence, number of such sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    stock = _Stock(left)
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            gap = min((g for g in open_by_gap if g >= length), default=capacity)
            pieces, free = open_by_gap[gap].pop() if gap in open_by_gap else ((), int(left[length]))
            times = min(free, int(left[length]))
            if free > times:
                open_by_gap[gap].append((pieces, free - times))
            elif not open_by_gap.get(gap):
                open_by_gap.pop(gap, None)
            stock.take((length,), times)
            pieces, gap = (*pieces, length), gap - length
            while times and gap and (more := stock.exact(gap)):
                fit = min(times, *(int(left[n]) // more.count(n) for n in more))
                stock.take(more, fit)
                open_by_gap[0].append(((*pieces, *more), fit))
                times -= fit
            if times:  # no exact filling: open only as many sequences as this length needs, and go on filling them
                needed = -(-times // (1 + gap // length))
                stock.take((length,), needed - times)
                open_by_gap[gap].append((pieces, needed))
                if pieces[:-1] and times > needed:
                    open_by_gap[gap + length].append((pieces[:-1], times - needed))
    return [group for groups in open_by_gap.values() for group in groups]


def _number_by_length(pieces: DataFrame, length: str, out: str) -> DataFrame:
    """Number the pieces of each length from 0 in ``out``, in parts that are numbered apart."""
    part, before, size = (free_name(pieces, f"_{out}_{x}") for x in ("part", "before", "size"))
    keys = [c for c in ("doc_id", "piece") if c in pieces.columns] or pieces.columns
    parted = pieces.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"))
    sizes = parted.groupBy(length, part).agg(F.count(F.lit(1)).alias(size))
    earlier = Window.partitionBy(length).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(length, part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    own = F.row_number().over(Window.partitionBy(length, part).orderBy(*keys)) - 1
    return parted.withColumn(out, own).join(sizes, [length, part]).withColumn(out, F.col(out) + F.col(before)).drop(part, before)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are gapless from offset 0. All other columns pass unchanged, so
    pieces may carry their ids or leave them behind. Pieces whose length is null
    or out of range are an error. ``pieces`` is read more than once: pass a
    stored table.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().limit(capacity + 1).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens, found {sorted(counts, key=str)[:5]}")
    used, sequence, runs = defaultdict(int), 0, []
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            runs.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    step = 1 + max(used.values(), default=0)
    keys = table[:, 0].astype(float) * step + table[:, 1] if step * capacity < 2 ** 53 else None
    by_length = {n: table[table[:, 0] == n] for n in used} if keys is None else None

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, number = size.to_numpy(np.int64), number.to_numpy(np.int64)
        if by_length is None:
            run = table[np.searchsorted(keys, size * float(step) + number, side="right") - 1]
        else:
            run = np.array([t[np.searchsorted(t[:, 1], k, side="right") - 1] for t, k in zip(map(by_length.get, size), number)])
        return pd.DataFrame({"sequence_id": run[:, 2] + number - run[:, 1], "offset": run[:, 3]})

    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    slim = pieces.select(*columns)
    number, at = free_name(slim, "_number"), free_name(slim, "_place")
    placed = _number_by_length(slim, length, number).withColumn(at, place(F.col(length), F.col(number)))
    return placed.select(*columns, f"{at}.sequence_id", f"{at}.offset")


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of ``docs`` with a checksum of its ids and its place in a sequence."""
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(pieces))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of SEQUENCE_LENGTH tokens."""
    return packed_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path(TOKENIZER))
