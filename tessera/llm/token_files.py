"""Write the token ids of a corpus to binary files in document order, and read them back.

A file holds whole documents in ascending order of their id: magic "TOKS",
document count u64, byte length of the size table u64, the document ids as i64
(little-endian), then the documents' token counts and all their token ids, both
as patched frame-of-reference blocks (``integer_blocks``). Files sort by name in
document order. Tasks write each file under a temporary name and then move it, so
a repeated task leaves the same files.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm import integer_blocks
from tessera.llm.encoding import shared_encoder, tokenizer_path
from tessera.session import checkpoint_root, materialize, run_id

TOKENIZER = "word_bpe_49k.json"
END_ID = 2  # closes each document
FILE_TOKENS = 8_000_000  # a file is closed once it holds so many
BATCH_ROWS = 512
NO_ID = -2 ** 63  # stands for a null document id
HEAD = "<4sQQ"


def _write(folder: str, name: str, doc_ids: list, documents: list[bytes]) -> int:
    sizes = integer_blocks.encode(np.fromiter((len(d) // 4 for d in documents), "<u4", len(documents)))
    ids = np.frombuffer(b"".join(documents), "<u4")
    keys = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    files, root = fs.FileSystem.from_uri(folder)
    draft = f"{root}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        for part in (struct.pack(HEAD, b"TOKS", len(documents), len(sizes)), keys.tobytes(), sizes, integer_blocks.encode(ids)):
            out.write(part)
    files.move(draft, f"{root}/{name}")
    return len(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode all documents into files of ``folder``; returns one stored row per file: name and n_tokens.

    ``folder`` is a new folder on storage that all executors share. Null texts
    count as empty. Rows with a null document id come first; rows that share an
    id stand side by side.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        part, made = TaskContext.get().partitionId(), []
        doc_ids, documents, held = [], [], 0

        def close() -> None:
            name = f"{part:07d}-{len(made):05d}.tok"
            made.append((name, _write(folder, name, doc_ids, documents)))

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                encoded = [ids + end for ids in encoder.encode([t or "" for t in some.column(1).to_pylist()])]
                doc_ids += some.column(0).to_pylist()
                documents += encoded
                held += sum(map(len, encoded)) // 4
                if held >= FILE_TOKENS:
                    close()
                    doc_ids, documents, held = [], [], 0
        if documents:
            close()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["name", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, "name string, n_tokens bigint"))


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and its ids.

    ``written`` is what ``write_token_files`` returned; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_stream(f"{root}/{name}") as source:
                    data = source.read()
                _, n, size = struct.unpack_from(HEAD, data)
                keys = np.frombuffer(data, "<i8", n, struct.calcsize(HEAD))
                body = struct.calcsize(HEAD) + 8 * n
                ends = np.cumsum(integer_blocks.decode(data[body:body + size]), dtype=np.int64)
                starts, tokens = np.concatenate([[0], ends[:-1]]), memoryview(data)[body + size:]
                for a in range(0, n, BATCH_ROWS):
                    b = min(n, a + BATCH_ROWS)
                    ids = integer_blocks.decode(tokens, int(starts[a]), int(ends[b - 1])).tobytes()
                    at = (starts[a:b] - starts[a]).tolist() + [len(ids) // 4]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[a:b], mask=keys[a:b] == NO_ID), pa.array(starts[a:b] + before),
                        pa.array(ends[a:b] - starts[a:b]), pa.array([ids[4 * i:4 * j] for i, j in zip(at, at[1:])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = written.select("name", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, written.rdd.getNumPartitions()), "name")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and describe each as read back from them."""
    folder = f"{checkpoint_root(spark)}/token-files-{run_id()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    written = write_token_files(docs, folder, tokenizer_path(TOKENIZER))
    return read_token_files(written, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
