"""Align the tokens of two vocabularies over the same texts.

Both tokenisations cut a text into byte ranges. All ranges are sorted by where they start; a group ends
where a start reaches the furthest end so far, which is where tokens of both sides end. Tokens of the
two sides whose ranges overlap are linked. How many documents hold a pair of ids linked, over the
whole corpus, tells which id of the one vocabulary best stands for one of the other.

A text has no tokens if it is null or empty, or if the tokens of either side don't spell it, for
example because the piece vocabulary writes a sign of its own for spaces that the text also holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.library_tokens import byte_level, piece_level
from starloom.llm.text_arrays import chunks
from starloom.session import new_workspace
from starloom.sinks.files import reload_staging

COMMON_PAIRS = 500_000  # linked pairs whose counts every task holds; all others are joined
_CHUNK = 1 << 18  # text bytes aligned at once; a longer text is taken alone
_HELD = 1 << 21  # pairs that a task counts before it passes them on


class Table:
    """Byte strings by number, joined without a loop."""

    def __init__(self, strings: list[bytes]) -> None:
        self.size = np.array([len(s) for s in strings], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All strings end to end, and where each ends."""
        size = self.size[numbers]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.start[numbers] - ends + size, size) + np.arange(size.sum())], ends


class Side(NamedTuple):
    """The tokens of one vocabulary: ids, byte ranges and groups; ``bounds`` cuts them into texts."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    group: np.ndarray
    bounds: np.ndarray


class Alignment(NamedTuple):
    """Two tokenisations of a block of texts. Link ``i`` joins tokens ``left[i]`` of ``a`` and
    ``right[i]`` of ``b``, in ascending order of ``left``."""

    a: Side
    b: Side
    left: np.ndarray
    right: np.ndarray

    def groups(self) -> np.ndarray:
        """How many groups each text has."""
        ends = np.append(-1, self.a.group)[self.a.bounds]  # the last group up to each text's end
        return np.diff(ends)

    def links(self) -> np.ndarray:
        """Where the links of each text begin, and the end."""
        return np.searchsorted(self.left, self.a.bounds)


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number the groups of overlapping ranges from 0; any order of ranges."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1])) if len(start) else 0
    return group


class Aligner:
    """Encodes texts on both sides and aligns them."""

    def __init__(self, spec: str, model: bytes) -> None:
        self.sides = byte_level(spec, specials=False), piece_level(model)
        self.spelling = [Table(side.spellings()) for side in self.sides]
        sizes = [len(t.size) for t in self.spelling]
        digits = [[b"%d" % i for i in range(n)] for n in sizes]
        # Ids in decimal with the sign behind them: within a side, at its end in a group.
        self.written = Table([d + sign for side, last in zip(digits, (b"|", b";"))
                              for sign in (b",", last) for d in side])
        self.first = np.cumsum([0, sizes[0], sizes[0], sizes[1]])  # where each of the four begins

    def align(self, texts: list[str | None]) -> Alignment:
        spaced = [" " + t if t else "" for t in texts]
        raw = [t.encode() for t in spaced]
        ids, bounds = zip(self.sides[0].encode(spaced), self.sides[1].encode([t[1:] for t in spaced]))
        spelt = []
        for side in (0, 1):
            data, ends = self.spelling[side].join(ids[side])
            spelt.append((data.tobytes(), np.append(0, ends)[bounds[side]].tolist()))
        same = np.array([all(data[at[i]:at[i + 1]] == t for data, at in spelt) for i, t in enumerate(raw)], bool)
        sides = []
        for side in (0, 1):
            count = np.where(same, np.diff(bounds[side]), 0)
            kept = ids[side][np.repeat(same, np.diff(bounds[side]))]
            end = np.cumsum(self.spelling[side].size[kept])
            sides.append((kept, end - self.spelling[side].size[kept], end, np.append(0, np.cumsum(count))))
        (a, a_start, a_end, a_bounds), (b, b_start, b_end, b_bounds) = sides
        group = coalesce(np.append(a_start, b_start), np.append(a_end, b_end))
        low = np.searchsorted(b_end, a_start, side="right")
        n = np.searchsorted(b_start, a_end) - low
        left = np.repeat(np.arange(len(a)), n)
        right = np.arange(len(left)) + np.repeat(low - np.cumsum(n) + n, n)
        return Alignment(Side(a, a_start, a_end, group[:len(a)], a_bounds),
                         Side(b, b_start, b_end, group[len(a):], b_bounds), left, right)

    def write_groups(self, found: Alignment) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        marked, keys = [], []
        for side, tokens in enumerate((found.a, found.b)):
            last = np.append(np.diff(tokens.group) > 0, True)[:len(tokens.ids)]
            marked.append(tokens.ids + np.where(last, self.first[2 * side + 1], self.first[2 * side]))
            keys.append(2 * tokens.group + side)
        order = np.argsort(np.concatenate(keys), kind="stable")
        data, ends = self.written.join(np.concatenate(marked)[order])
        cuts, text = np.append(0, ends)[found.a.bounds + found.b.bounds].tolist(), data.tobytes().decode()
        return [text[b:max(b, e - 1)] for b, e in zip(cuts, cuts[1:])]


@cache
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def _vocabularies(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> tuple[Broadcast, Callable[[], Aligner]]:
    with open(byte_vocabulary, encoding="utf-8") as spec, open(piece_model, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))
    return shared, lambda: _aligner(*shared.value)


def _codes(found: Alignment) -> np.ndarray:
    """Each link's pair of ids as one number."""
    return found.a.ids[found.left].astype(np.int64) << 32 | found.b.ids[found.right]


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Add ``groups``: for each text, the ids of both sides group by group, as ``array<struct<a, b>>``.
    Texts without tokens have no groups. Other columns are kept, an earlier ``groups`` is replaced."""
    _, aligner = _vocabularies(docs, byte_vocabulary, piece_model)
    kept = [c for c in docs.columns if c != "groups"]
    name = "_written"
    while name in kept:
        name += "_"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                texts = aligner().write_groups(aligner().align(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, name])

    schema = docs.select(*kept).schema.add(name, "string")
    ids = lambda group, side: F.split(F.split_part(group, F.lit("|"), F.lit(side)), ",").cast("array<int>")
    groups = F.transform(F.split(name, ";"), lambda g: F.struct(ids(g, 1).alias("a"), ids(g, 2).alias("b")))
    return docs.select(*kept).mapInArrow(write, schema).select(
        *kept, F.when(F.col(name) != "", groups).otherwise(F.array().cast(
            "array<struct<a:array<int>,b:array<int>>>")).alias("groups"))


def link_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` of every text, and ``links``: its linked pairs
    of ids, as often as they are linked, in 4 bytes each if all ids of both sides fit into 2, else in 8."""
    _, aligner = _vocabularies(docs, byte_vocabulary, piece_model)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                found = aligner().align(part.column("text").to_pylist())
                codes = _codes(found)
                if max(len(t.size) for t in aligner().spelling) <= 1 << 16:
                    codes = (codes >> 16 | codes & 0xFFFF).astype(np.uint32)
                data, cuts = codes.tobytes(), (codes.itemsize * found.links()).tolist()
                digests = [sha256(t.encode()).hexdigest() if t else "" for t in aligner().write_groups(found)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_a": np.diff(found.a.bounds), "n_b": np.diff(found.b.bounds),
                    "n_groups": found.groups(), "n_links": np.diff(found.links()),
                    "groups_sha256": pa.array(digests, pa.string()),
                    "links": pa.array([data[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        link, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")


def _unpacked(linked: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of some texts, and the places where each text begins and ends in them."""
    data, bounds = b"".join(linked.column("links").to_pylist()), np.append(0, np.cumsum(linked.column("n_links")))
    if len(data) > 4 * bounds[-1]:
        return np.frombuffer(data, np.int64), bounds
    codes = np.frombuffer(data, np.uint32).astype(np.int64)
    return codes >> 16 << 32 | codes & 0xFFFF, bounds


def count_links(linked: DataFrame) -> DataFrame:
    """``pair, documents``: in how many texts of ``link_documents`` each pair of ids is linked. ``pair`` holds
    the first side's id in its high 32 bits and the second side's in its low ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # all texts are encoded, so a worker needn't hold the vocabularies any more
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in chunks(batch, "links", _CHUNK):
                links, bounds = _unpacked(part)
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                # Once per text: the pairs are numbered so that one sort finds each with its texts.
                codes, number = np.unique(links, return_inverse=True)
                once = np.unique(number * len(part) + text) // len(part)
                pairs, n = _summed(np.append(pairs, codes), np.append(n, np.bincount(once, minlength=len(codes))))
                if len(pairs) > _HELD:
                    yield pa.RecordBatch.from_pydict({"pair": pairs, "documents": n})
                    pairs, n = pairs[:0], n[:0]
        yield pa.RecordBatch.from_pydict({"pair": pairs, "documents": n})

    return linked.select("n_links", "links").mapInArrow(count, "pair long, documents long") \
        .groupBy("pair").agg(F.sum("documents").alias("documents"))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(n[order], first) if len(keys) else n[:0]


def link_report(docs: DataFrame, byte_vocabulary: str, piece_model: str,
                common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well the tokens of both sides match in each document.

    Returns for every row: ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links whose pair is linked
    in as many documents as any pair of its first id), ``count_sum`` (documents of each link's pair,
    summed over links) and ``groups_sha256`` (a digest of ``a1,a2|b1;a3|b2,b3``, empty without
    tokens). Texts are encoded once and their links stored. The counts of the ``common_pairs`` most
    common pairs go to every task; links of rarer pairs are joined with theirs, and none of those is in
    many documents."""
    spark = docs.sparkSession
    work = new_workspace(spark, "links")
    linked = reload_staging(link_documents(docs, byte_vocabulary, piece_model), f"{work}/texts")
    counts = reload_staging(count_links(linked), f"{work}/pairs")
    top = counts.orderBy(F.desc("documents"), "pair").limit(common_pairs).toArrow()
    by_id = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("documents").alias("most")).collect()
    most = np.zeros(max((row.id for row in by_id), default=0) + 1, np.int64)  # one number per id
    for row in by_id:
        most[row.id] = row.most
    pairs, n = (top.column(c).to_numpy() for c in ("pair", "documents"))
    order = np.argsort(pairs)
    known = spark.sparkContext.broadcast((pairs[order], n[order], most))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()
        pairs, counted, most = known.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, "links", _CHUNK):
                codes, bounds = _unpacked(part)
                place = np.minimum(np.searchsorted(pairs, codes), max(0, len(pairs) - 1))
                common = pairs[place] == codes if len(pairs) else np.zeros(len(codes), bool)
                n = np.where(common, counted[place], 0) if len(pairs) else np.zeros(len(codes), np.int64)
                best = common & (n == most[codes >> 32])
                per_text = lambda values: np.diff(np.append(0, np.cumsum(values))[bounds])
                rows = np.arange(row, row + len(part))
                row += len(part)
                given = {c: part.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                yield _rows(len(part), row=rows, pair=-1 - rows, n_best=per_text(best), count_sum=per_text(n), **given)
                rare = np.flatnonzero(~common)
                if len(rare):
                    text = np.repeat(rows, np.diff(bounds))[rare]
                    once, links = np.unique(np.stack([text, codes[rare]]), axis=1, return_counts=True)
                    yield _rows(len(links), row=once[0], pair=once[1], rare=links,
                                most=most[once[1] >> 32])

    found = linked.mapInArrow(report, _SCHEMA)
    joined = found.join(counts, "pair", "left")
    mine = F.coalesce("documents", F.lit(0))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")],
        (F.sum("n_best") + F.sum(F.when(mine == F.col("most"), F.col("rare")).otherwise(0))).alias("n_best"),
        (F.sum("count_sum") + F.sum(mine * F.coalesce("rare", F.lit(0)))).alias("count_sum"),
        F.max("groups_sha256").alias("groups_sha256")).drop("row")


_SCHEMA = ("row long, pair long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string, rare long, most long")


def _rows(size: int, **columns) -> pa.RecordBatch:
    """Rows of ``_SCHEMA``; columns not given are null."""
    fields = [(name, pa.string() if kind == "string" else pa.int64())
              for name, kind in (field.split() for field in _SCHEMA.split(", "))]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if isinstance(columns.get(c), np.ndarray) else
         columns.get(c, pa.nulls(size, kind)) for c, kind in fields], [c for c, _ in fields])
