"""Near-duplicate documents by consistent weighted sampling.

Texts become weighted sets of five-word shingles (TF-IDF). Improved consistent weighted sampling
draws from each set samples that two sets share with the probability of their weighted Jaccard
similarity; bands of samples bring likely pairs together, and each pair is then verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.rows import beside_row, with_row
from starloom.llm.text_arrays import chunks, hash_words, mix, split_words
from starloom.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 5
COUNTERS = 1 << 18  # shingles that share a counter also share their document frequency
LEAST_IDF = 0.75  # of a shingle in every document, against 1 for a rare one
BLOCK_BYTES = 1 << 20  # of texts that are compared with another such block at once
_DRAWS = 1 << 14  # rows of the table of random draws
_BLOCK = 1 << 12
_ODD = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and each text's range; under five words the whole text is one."""
    words = split_words(texts)
    hashes, n = hash_words(words), np.diff(words.bounds)
    padded = np.append(hashes, np.zeros(SHINGLE - 1, np.uint64))
    value = hashes * _ODD[0]
    for k in range(1, SHINGLE):
        value += padded[k:k + len(hashes)] * _ODD[k]
    inside = np.arange(len(hashes)) <= words.bounds[words.doc + 1] - SHINGLE
    for i in np.flatnonzero((n > 0) & (n < SHINGLE)):
        first, stop = words.bounds[i], words.bounds[i + 1]
        inside[first], value[first] = True, (hashes[first:stop] * _ODD[:stop - first]).sum()
    return mix(value[inside]), np.append(0, np.cumsum(inside))[words.bounds]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in chunks(batch):
            value, bounds = _shingles(part.column("text"))
            cell = (value % np.uint64(COUNTERS)).astype(np.int64)
            for a, b in zip(bounds[:-1], bounds[1:]):
                seen[cell[a:b]] += 1  # once per document, however often it repeats
    cell = np.flatnonzero(seen)
    yield pa.record_batch({"cell": pa.array(cell, pa.int32()), "n": pa.array(seen[cell])})


def document_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each counter, from 1 (rare) down to ``LEAST_IDF``."""
    found = (docs.select("text").mapInArrow(_count_documents, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    share = np.maximum(counts - counts.mean(), 1) / max(docs.count(), 1)
    rarity = np.clip(np.log(np.minimum(share, 1)) / np.log(1e-3), 0, 1)
    return (LEAST_IDF + (1 - LEAST_IDF) * rarity).astype(np.float32)


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """Random rates, offsets and shifts of each element row, and the ranks at weight 1."""
    rng = np.random.default_rng(0)
    shape = (_DRAWS, BANDS * BAND_SAMPLES)
    rate, c = (rng.gamma(2.0, 1.0, shape).astype(np.float32) for _ in range(2))
    log_c, shift = np.log(c), rng.random(shape, np.float32)
    return rate, log_c, shift, _rank(log_c + rate * shift - rate)


def _rank(key: np.ndarray) -> np.ndarray:
    """Sampling keys as integers whose low bits are free for a position within a block."""
    return (np.clip((key + 16) * (1 << 14), 0, (1 << 19) - 1).astype(np.int32)) * _BLOCK


def _sample(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One band key per band for a set of distinct ``value`` with ``weight``.

    For each of its draws, the element with the least key is the sample; together with the weight
    step that it falls in, two sets share it as often as their weighted Jaccard similarity.
    """
    rate, log_c, shift, plain = _draws()
    best = np.full(rate.shape[1], np.iinfo(np.int32).max, np.int32)
    drawn = np.zeros(rate.shape[1], np.uint64)
    for i in range(0, len(value), _BLOCK):
        v, w = value[i:i + _BLOCK], weight[i:i + _BLOCK]
        row = (v >> np.uint64(40)).astype(np.int64) % _DRAWS
        rank = plain[row]
        other = np.flatnonzero(w != 1)
        if len(other):
            r, s, log_w = rate[row[other]], shift[row[other]], np.log(w[other])[:, None]
            step = np.floor(log_w / r + s)
            rank[other] = _rank(log_c[row[other]] - r * (step - s + 1))
        rank += np.arange(len(v), dtype=np.int32)[:, None]
        low = rank.min(0)
        at = low % _BLOCK
        sample = v[at]
        if len(other):
            log_w = np.log(w[at])
            column = np.arange(len(at))
            step = np.floor(log_w / rate[row[at], column] + shift[row[at], column])
            sample = sample + step.astype(np.int64).view(np.uint64) * _ODD[99]
        better = low - at < best
        best[better], drawn[better] = (low - at)[better], mix(sample[better])
    bands = drawn.reshape(BANDS, BAND_SAMPLES) * _ODD[:BAND_SAMPLES]
    return mix(bands.sum(1, dtype=np.uint64) + _ODD[100:100 + BANDS])


def _weighted(value: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, times = np.unique(value, return_counts=True)
    return distinct, times * idf[(distinct % np.uint64(COUNTERS)).astype(np.int64)]


def _signer(idf: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                value, bounds = _shingles(part.column("text"))
                bands = [_sample(*_weighted(value[a:b], idf)).view(np.int64) if b > a else []
                         for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch({
                    "row": part.column("row"), "doc_id": part.column("doc_id"),
                    "node": part.column("node"), "bands": pa.array(bands, pa.list_(pa.int64())),
                    "size": pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())})
    return sign


def _verifier(idf: np.ndarray):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a"):
                (va, ba), (vb, bb) = _shingles(part.column("text_a")), _shingles(part.column("text_b"))
                alike = []
                for i in range(part.num_rows):
                    x, wx = _weighted(va[ba[i]:ba[i + 1]], idf)
                    y, wy = _weighted(vb[bb[i]:bb[i + 1]], idf)
                    _, ix, iy = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    common = np.minimum(wx[ix], wy[iy]).sum()
                    alike.append(common / (wx.sum() + wy.sum() - common))
                yield pa.record_batch({"a": part.column("a"), "b": part.column("b"),
                                       "similarity": pa.array(alike, pa.float64())})
    return verify


def _overlaps(texts: pa.Array, left: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text in ``left`` to each of the others."""
    value, bounds = _shingles(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    weight = idf[(value % np.uint64(COUNTERS)).astype(np.int64)].astype(np.float64)
    total = np.bincount(doc, weight, len(texts))
    # The k-th repeat of a shingle counts as an element of its own: then the smaller of two weights
    # is a sum of products, and a matrix product gives it for all pairs.
    at = np.arange(len(value))
    fresh = np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]))[:len(value)]
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))
    _, code, times = np.unique(mix(value + repeat.astype(np.uint64) * _ODD[200]),
                               return_inverse=True, return_counts=True)
    met = times > 1
    column, used = np.cumsum(met) - 1, met[code]
    column, doc, weight = column[code[used]], doc[used], weight[used]
    order = np.argsort(column, kind="stable")
    column, doc, weight = column[order], doc[order], weight[order]
    common = np.zeros((left.sum(), (~left).sum()))
    width = 2048
    for start in range(0, int(met.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(texts), width))
        has[doc[a:b], column[a:b] - start] = np.sqrt(weight[a:b])
        common += has[left] @ has[~left].T
    return common / (total[left][:, None] + total[~left] - common)


def _block_linker(idf: np.ndarray, similarity: float):
    def link(table: pa.Table) -> pa.Table:
        left = table.column("is_left").to_numpy()
        names, part = np.unique(table.column("part").to_numpy(), return_inverse=True)
        near = _overlaps(table.column("text").combine_chunks(), left, idf) >= similarity - 1e-12  # rounding
        i, j = np.nonzero(near)
        a, b = part[left][i], part[~left][j]
        label, before = np.arange(len(names)), None
        while before is None or (label != before).any():  # one link per group instead of one per pair
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        moved = np.flatnonzero(label != np.arange(len(names)))
        return pa.table({"a": names[moved], "b": names[label[moved]]})
    return link


def _blocks(members: DataFrame) -> DataFrame:
    """Lay out the comparisons left in each bucket of ``members`` (band, node, size, part).

    The texts outside a bucket's largest part form left blocks, all its texts right blocks; each left
    block meets each right block once. Buckets of a single part need no comparison.
    """
    size = F.col("size") + 1000  # also bounds the number of very short texts
    held = members.groupBy("band", "part").agg(F.sum(size).alias("held"))
    bands = held.groupBy("band").agg(
        F.max(F.struct("held", "part")).alias("main"), F.sum("held").alias("all")).where("all > main.held")
    placed = members.join(bands, "band").select(
        "band", "node", "part", (F.col("part") != F.col("main.part")).alias("is_left"),
        F.ceil((F.col("all") - F.col("main.held")) / BLOCK_BYTES).alias("lefts"),
        F.ceil(F.col("all") / BLOCK_BYTES).alias("rights"), F.xxhash64("node", "band").alias("draw"))
    mine = [F.pmod("draw", n).alias(f"{side}_block") for side, n in (("left", "lefts"), ("right", "rights"))]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(f"{side}_block")
             for side, n in (("left", "lefts"), ("right", "rights"))]
    return placed.where("is_left").select("band", "node", "part", "is_left", mine[0], every[1]).unionByName(
        placed.select("band", "node", "part", F.lit(False).alias("is_left"), every[0], mine[1]))


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are alike, directly or through others.

    Returns ``row`` (position in ``docs``), ``doc_id``, ``class_id`` (the least ``doc_id`` of the
    group) and ``first``, true for exactly one row of each group: the least by ``doc_id``, then
    ``row``. Equal texts are always grouped. Texts without words, and null ones, stand alone.

    In a bucket of candidates every text is first compared with one leader, which joins most copies at
    the cost of one comparison each. Where a bucket still holds several groups, the texts outside
    its largest group are compared with all of the bucket, block by block, so no candidate is dropped
    and no task holds more than two blocks of texts.
    """
    checkpoint_root(docs.sparkSession)
    idf = document_weights(docs)
    texts = with_row(docs.select("doc_id", "text")).select(
        "row", "doc_id", "text", F.xxhash64("text").alias("node"))
    signed = texts.mapInArrow(_signer(idf), "row long, doc_id long, node long, bands array<long>, size long").checkpoint()
    entries = signed.select(F.explode("bands").alias("band"), "node", "size")
    shared = entries.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("high"))
    shared = shared.where("leader != high").select("band", "leader")
    candidates = entries.join(shared, "band").distinct().checkpoint()
    sources = signed.groupBy("node").agg(F.min("row").alias("row"))

    def text_of(nodes: DataFrame) -> DataFrame:
        return texts.select("row", "text").join(nodes.distinct().join(sources, "node"), "row").select("node", "text")

    pairs = candidates.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    found = text_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    alike = both.mapInArrow(_verifier(idf), "a long, b long, similarity double")
    parts = connected_components(alike.where(F.col("similarity") >= similarity).select("a", "b"))

    open_ = candidates.select("band", "node", "size").join(parts, "node", "left").select(
        "band", "node", "size", F.coalesce("component", "node").alias("part"))
    work = _blocks(open_).checkpoint()
    links = (work.join(text_of(work.select("node")), "node").groupBy("band", "left_block", "right_block")
             .applyInArrow(_block_linker(idf, similarity), "a long, b long"))
    merged = connected_components(links).select(F.col("node").alias("part"), F.col("component").alias("whole"))

    nodes = signed.select("row", "doc_id", F.when(F.size("bands") > 0, F.col("node")).alias("node"))
    nodes = nodes.join(parts, "node", "left").select(
        "row", "doc_id", F.coalesce("component", "node").alias("part"))
    nodes = nodes.join(merged, "part", "left").select("row", "doc_id", F.coalesce("whole", "part").alias("node"))
    least = nodes.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    return nodes.join(least, "node", "left").select(
        "row", "doc_id", F.coalesce("least.doc_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("least.row") == F.col("row"), F.lit(True)).alias("first"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged."""
    kept = find_near_duplicates(docs, similarity).where("first").select("row")
    return beside_row(docs).join(kept, "row").select("doc.*")
