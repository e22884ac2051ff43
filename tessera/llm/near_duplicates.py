"""Near-duplicate documents by weighted MinHash.

Documents are bags of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws SAMPLES shingles per document so that two documents draw
the same one with a chance equal to their weighted Jaccard similarity. As many are
drawn without weights, for documents that are alike as sets of shingles but repeat
some of them more or less often. Samples are banded; documents that agree in a band
are compared exactly, and those at least SIMILARITY alike, weighted or as sets, are
linked. Classes are the connected components.

All work is done on distinct texts, named by a 64-bit hash, so exact copies cost
one comparison however many there are. Within a band's bucket each text is first
compared with one leader, which joins most groups of copies at a linear cost. Only
buckets that still hold several classes are then searched in full, in blocks of
bounded size, for links between their classes. So no link of a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.text_statistics import words_of
from tessera.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4  # of each kind of samples; at similarity 0.8 two texts share a band with a chance of 0.998
SAMPLES = BANDS * ROWS
# Document frequencies are counted by shingle hash in so many buckets: a bounded table however large the corpus is.
FREQUENCY_BUCKETS = 1 << 18
# A shingle's weight rises from 1, if all documents have it, to 1 + RARITY if one has. Undamped, the common shingles
# of a large group of copies would weigh so little that a single edited word set its members apart.
RARITY = 0.25
DRAWS = 1 << 12  # quantiles of the random variables that sampling looks up
BLOCK = 256  # texts of a bucket that are compared with one another at once
BLOCK_SHINGLES = 1 << 20  # shingles that such a block holds, unless a single text has more
STEP = 1 << 14  # shingles sampled at once, so that intermediate arrays stay in the processor's cache


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text's word hashes and how often each occurs.

    A text of one to four words is a single shingle; one without words has none.
    """
    words = words.view(np.uint64)
    n = max(min(len(words), 1), len(words) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        mixed = mixed * np.uint64(0x100000001B3) + words[k:k + n]
    mixed = np.sort(_mixed(mixed, 1))
    first = np.flatnonzero(np.concatenate([[True], mixed[1:] != mixed[:-1]])) if n else np.zeros(0, int)
    return mixed[first], np.diff(first, append=n)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """Rows of an array<bigint> column without copying."""
    flat, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(at[:-1], at[1:])]


def _draw_tables() -> tuple[np.ndarray, np.ndarray]:
    """Equally likely values of r ~ Gamma(2, 1) and ln c, c ~ Gamma(2, 1), each in a shuffled order."""
    rng = np.random.default_rng(20)
    r = np.sort(rng.gamma(2.0, 1.0, (DRAWS, 64)).ravel()).reshape(DRAWS, 64).mean(1)
    return rng.permutation(r).astype(np.float32), rng.permutation(np.log(r)).astype(np.float32)


def sample(hashes: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES consistent weighted samples of each document, as [documents, SAMPLES] hashes.

    ``starts`` are the positions at which the documents' shingles begin; none is empty.
    """
    r_table, c_table = _draw_tables()
    mask, shift = np.uint64(DRAWS - 1), np.uint64(12)
    out = np.empty((len(starts), SAMPLES), np.uint64)
    place = np.arange(len(hashes), dtype=np.int64)
    for s in range(SAMPLES):
        h = _mixed(hashes, (s + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1)
        r, log_c = r_table[h & mask], c_table[(h >> shift) & mask]
        beta = (h >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
        t = np.floor(log_weights / r + beta)
        log_a = log_c - r * (t - beta + 1)
        # Order by log_a with the position in the low bits; adding 2**10 keeps the float positive, so its bits sort like it.
        key = (log_a.astype(np.float64) + 1024).view(np.int64) & ~np.int64((1 << 24) - 1) | place
        best = np.minimum.reduceat(key, starts) & ((1 << 24) - 1)
        out[:, s] = _mixed(hashes[best] + t[best].astype(np.int64).view(np.uint64), s)
    return out


def sample_sets(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES shingles of each document drawn without weights, as [documents, SAMPLES] hashes.

    Each is the least by a hash; the two halves of a hash give two orders.
    """
    out = np.empty((len(starts), SAMPLES), np.uint64)
    for s in range(0, SAMPLES, 2):
        h = _mixed(hashes, (s + 1) * 0x2545F4914F6CDD1D & (1 << 64) - 1)
        out[:, s] = np.minimum.reduceat(h, starts) >> np.uint64(32)
        out[:, s + 1] = np.minimum.reduceat(h << np.uint64(32), starts) >> np.uint64(32)
    return out


def _band_hashes(samples: np.ndarray) -> np.ndarray:
    out = np.zeros((len(samples), BANDS), np.uint64)
    for k in range(ROWS):
        out = _mixed(out + samples[:, k::ROWS], k)
    return out.view(np.int64)


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for words in _lists(batch.column(0)):
            np.add.at(total, (shingles(words)[0] % np.uint64(FREQUENCY_BUCKETS)).view(np.int64), 1)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight of a shingle by the share of documents that have it, for each of FREQUENCY_BUCKETS buckets."""
    counted = texts.select("words").mapInArrow(_count_shingles, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most FREQUENCY_BUCKETS rows
    total = np.ones(FREQUENCY_BUCKETS)
    total[table["bucket"]] = table["n"]
    documents = max(2, texts.count())
    return (1 + RARITY * np.maximum(0, np.log(documents / total)) / np.log(documents)).astype(np.float32)


def _weights(hashes: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return times.astype(np.float32) * idf[(hashes % np.uint64(FREQUENCY_BUCKETS)).view(np.int64)]


def signatures(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Each distinct text's number of shingles and band hashes: key, size, bands. Texts without words are left out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held, size = [], [], 0
            for key, words in zip(batch.column(0).to_pylist(), _lists(batch.column(1))):
                if len(words):
                    keys.append(key)
                    held.append(shingles(words))
                    size += len(held[-1][0])
                if size >= STEP:
                    yield close(keys, held)
                    keys, held, size = [], [], 0
            if keys:
                yield close(keys, held)

    def close(keys: list[int], held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, times = (np.concatenate(part) for part in zip(*held))
        starts = np.cumsum([0, *(len(h) for h, _ in held[:-1])])
        drawn = sample(hashes, np.log(_weights(hashes, times, idf)), starts), sample_sets(hashes, starts)
        bands = np.concatenate([_band_hashes(samples) for samples in drawn], axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
        sizes = pa.array([len(h) for h, _ in held], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), sizes, lists], ["key", "size", "bands"])

    return texts.mapInArrow(run, "key bigint, size bigint, bands array<bigint>").dropDuplicates(["key"])


def _hashed(texts: DataFrame) -> DataFrame:
    """Each text's key and hashed words."""
    return texts.select("key", F.transform(words_of(F.lower("text")), lambda w: F.xxhash64(w)).alias("words"))


def _chosen(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Hashed words of the texts that ``keys`` names, one row per text. Texts are smaller than their hashes, so they are sent."""
    return _hashed(texts.join(keys.distinct(), "key", "left_semi").dropDuplicates(["key"]))


def _similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs (a, b) of text keys that are at least SIMILARITY alike, weighted or unweighted.

    The unweighted similarity counts too, so that rare words in a few edits cannot part copies.
    """
    chosen = materialize(_chosen(texts, pairs.select(F.explode(F.array("a", "b")).alias("key"))))
    side = lambda k: chosen.select(F.col("key").alias(k), F.col("words").alias(f"{k}_words"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, two in zip(_lists(batch.column("a_words")), _lists(batch.column("b_words"))):
                (h, n), (g, m) = shingles(one), shingles(two)
                u, v = _weights(h, n, idf), _weights(g, m, idf)
                _, i, j = np.intersect1d(h, g, assume_unique=True, return_indices=True)
                common = float(np.minimum(u[i], v[j]).sum())
                weighted = common / max(float(u.sum()) + float(v.sum()) - common, 1e-9)
                alike.append(max(weighted, len(i) / max(1, len(h) + len(g) - len(i))) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint")


def similarities(texts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Similarity of each text to each other one, the larger of weighted and unweighted, from their word hashes.

    The diagonal has no meaning, as shingles of a single text are left out.
    The n-th occurrence of a shingle counts as a feature of its own, so that the
    weight two texts share is a product of matrices. Features are taken in slabs.
    """
    held = [shingles(words) for words in texts]
    hashes, times = (np.concatenate(part) for part in zip(*held))
    owner = np.repeat(np.repeat(np.arange(len(held)), [len(h) for h, _ in held]), times)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)
    weight = _weights(hashes, np.ones_like(times), idf).repeat(times)
    total = np.bincount(owner, weight, len(held)), np.bincount(owner, nth == 0, len(held))
    _, feature, uses = np.unique(_mixed(hashes.repeat(times) + nth.view(np.uint64), 2), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses[feature] > 1)
    shared = shared[np.argsort(feature[shared], kind="stable")]
    column = np.cumsum(np.diff(feature[shared], prepend=-1) != 0) - 1
    common = np.zeros((2, len(held), len(held)))
    slab = 1 << 12
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, slab):
        low, high = np.searchsorted(column, [start, start + slab])
        part, at = shared[low:high], column[low:high] - start
        for k, value in enumerate((np.sqrt(weight[part]), nth[part] == 0)):
            has = np.zeros((len(held), slab), np.float32)
            has[owner[part], at] = value
            common[k] += has @ has.T
    return np.max([c / np.maximum(t[:, None] + t - c, 1e-9) for c, t in zip(common, total)], axis=0)


def _links_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links (a, b) between texts that share a bucket but not a class, at least one for each two classes that have any.

    A large bucket is dealt into blocks by hash, and each two blocks are compared
    in a task of their own. Buckets with the same members are searched once.
    """
    placed = materialize(members.join(classes.select(F.col("id").alias("key"), "label"), "key", "left").select(
        "band", "bucket", "key", "size", F.coalesce("label", "key").alias("class")))
    mixed = placed.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.bit_xor("key").alias("members"),
        F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high").dropDuplicates(["n", "shingles", "members"])
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    dealt = materialize(placed.join(mixed.select("band", "bucket", blocks.alias("blocks")), ["band", "bucket"]).withColumn(
        "own", F.pmod(F.xxhash64("key"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "key", "class"))

    def run(block: pa.Table) -> pa.Table:
        key, group, own = (block.column(name).to_numpy() for name in ("key", "class", "own"))
        alike = similarities(_lists(block.column("words").combine_chunks()), idf) >= SIMILARITY
        alike &= group[:, None] < group
        if block.column("one")[0] != block.column("two")[0]:
            alike &= own[:, None] != own  # texts of the same block meet in the task of that block
        a, b = np.nonzero(alike)
        _, first = np.unique(np.stack([group[a], group[b]]), axis=1, return_index=True)
        return pa.table({"a": key[a[first]], "b": key[b[first]]})

    return dealt.join(_chosen(texts, dealt.select("key")), "key").groupBy("band", "bucket", "one", "two").applyInArrow(run, "a bigint, b bigint")


def text_key(text: str = "text") -> Column:
    """Name of a text, the same for exact copies."""
    return F.xxhash64(text)


def text_classes(texts: DataFrame) -> DataFrame:
    """Classes of near-duplicate texts that have more than one: key and class, itself a key.

    ``texts`` has the keys of all texts and the texts; it is read several times.
    """
    hashed = _hashed(texts)
    idf = inverse_frequencies(hashed)
    bands = materialize(signatures(hashed, idf)).select("key", "size", F.posexplode("bands").alias("band", "bucket"))
    leaders = bands.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("leader")).filter("n > 1").drop("n")
    members = materialize(bands.join(leaders, ["band", "bucket"]))
    pairs = members.select(F.col("leader").alias("a"), F.col("key").alias("b")).filter("a < b").distinct()
    links = materialize(_similar(materialize(pairs), texts, idf))
    missed = materialize(_links_between_classes(members, components(links), texts, idf))
    return components(links.union(missed)).select(F.col("id").alias("key"), F.col("label").alias("class"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among its exact and near copies.

    Documents without a word (null, empty or blank text) are each their own
    class, as nothing says that they are copies. A row without a doc_id gets the
    class of its text, which is null if no row of it has an id.
    """
    texts = docs.select(text_key().alias("key"), "text")
    rows = docs.select("doc_id", F.when(F.length(F.trim(F.translate("text", "\t\n\x0b\f\r", "     "))) > 0, text_key()).alias("key"))
    named = materialize(rows.join(text_classes(texts), "key", "left").select(
        "doc_id", F.coalesce("class", "key").alias("class")))
    smallest = named.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return named.join(smallest, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.

    Repeated rows count as copies. Rows without a doc_id stay, unless they repeat one another.
    """
    extra = near_duplicate_classes(docs.select("doc_id", "text")).filter("class_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
