"""Mix sources to target weights in fixed-length blocks of words.

The words of a source stand in one long row, cut into blocks. Every output shard draws how many
blocks it takes from each source (multinomial counts, conditioned on the totals, so the targets
are met exactly). A source's slots are numbered through all shards and mapped to its blocks by a
pseudorandom permutation of the block numbers; a source that must give more than it has goes
through its blocks again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import beside_row, running_total, spare_name, with_row
from starloom.llm.text_arrays import chunks, split_words
from starloom.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 1 << 14
MOST_PASSES = 2.0
_LARGEST_STEP = 1 << 28  # keeps step * block number inside 64 bits


def count_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float,
                   most: float = MOST_PASSES) -> list[float]:
    """Words to take from each source: ``share`` times all words, split by weight. No source gives
    more than ``most`` times its size; what it cannot give goes to the others by weight."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(size)), size > 0
    left = share * size.sum()
    while open_.any() and left > 0:
        part = left * weight * open_ / (weight * open_).sum()
        full = open_ & (part >= most * size)
        if not full.any():
            target[open_] = part[open_]
            break
        target[full] = most * size[full]
        left -= target[full].sum()
        open_ &= ~full
    return target.tolist()


def _draw_shards(owed: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[int, np.ndarray]]:
    """Source counts of one output shard after another until nothing is owed. The odds follow what
    each source still owes, so the last shard settles every total."""
    owed = owed.copy()
    shard = 0
    while owed.sum():
        need, counts = min(SHARD_BLOCKS, int(owed.sum())), np.zeros_like(owed)
        while need:
            left = owed - counts
            counts += np.minimum(rng.multinomial(need, left / left.sum()), left)
            need = min(SHARD_BLOCKS, int(owed.sum())) - int(counts.sum())
        yield shard, counts
        owed -= counts
        shard += 1


def _slots(size: int, target: int, rng: np.random.Generator) -> dict[str, int]:
    """How a source of ``size`` words yields ``target`` words: its number of blocks, the step and
    shift of its block permutation, the slots it fills and the words used of the last one."""
    blocks = -(-size // BLOCK_WORDS)
    step = int(rng.integers(1, min(blocks, _LARGEST_STEP) + 1))
    while gcd(step, blocks) != 1:
        step = step % min(blocks, _LARGEST_STEP) + 1
    shift = int(rng.integers(0, blocks))
    passes, rest = divmod(target, size)
    slots, last = passes * blocks, BLOCK_WORDS
    if rest:
        short_at = (blocks - 1 - shift) * pow(step, -1, blocks) % blocks if blocks > 1 else 0
        missing = blocks * BLOCK_WORDS - size if rest > short_at * BLOCK_WORDS else 0
        more = max(-(-(rest + missing) // BLOCK_WORDS), short_at + 1 if missing else 1)
        slots += more
        last = rest + missing - (more - 1) * BLOCK_WORDS
        if missing and more == short_at + 1:
            last = rest - short_at * BLOCK_WORDS
    return {"blocks": blocks, "step": step, "shift": shift, "slots": slots, "last": last}


def plan_mixture(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], share: float,
                 seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Decide which words of which document the mixture takes, and where they go.

    ``weights`` gives the weight of each source from their names in code-point order, null last;
    the mixture holds ``share`` times as many words as ``docs``. One row per source meets on the
    driver, nothing else does.

    Returns two tables. ``sizes``: ``row`` (position in ``docs``), ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target``. ``pieces``: ``row``, ``pass`` (from 0), ``from_word``,
    ``to_word`` (exclusive), ``shard`` and ``slot``, the block's place in the output. Documents
    without words have no pieces; an empty table gives two empty ones. The same rows give the same
    mixture.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sizes = with_row(docs.select("doc_id", "source", "text")).select(
        "row", "doc_id", "source", count_words(F.col("text")).alias("size"))
    sizes = sizes.checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    names, amounts = [r["source"] for r in totals], [r["size"] for r in totals]
    targets = source_targets(amounts, weights(names), share)
    rng = np.random.default_rng(seed)
    sources = [_slots(n, round(t), rng) if n and round(t) else None for n, t in zip(amounts, targets)]
    owed = np.array([s["slots"] if s else 0 for s in sources], np.int64)

    draws, taken = [], np.zeros_like(owed)
    for shard, counts in _draw_shards(owed, rng):
        draws += [(i, shard, int(taken[i]), int(taken[i] + n)) for i, n in enumerate(counts) if n]
        taken += counts
    about = [(i, name, int(n), float(t), *((s["blocks"], s["step"], s["shift"], s["slots"], s["last"])
              if s else (0, 0, 0, 0, 0)))
             for i, (name, n, t, s) in enumerate(zip(names, amounts, targets, sources))]
    about = F.broadcast(spark.createDataFrame(
        about, "number int, name string, source_size long, target double, blocks long, step long, "
               "shift long, slots long, last long"))
    sizes = sizes.join(about, F.col("source").eqNullSafe(F.col("name")))

    slots = (spark.createDataFrame(draws, "number int, shard int, first long, stop long")
             .repartition("number", "shard")
             .select("number", "shard", F.explode(F.sequence("first", F.col("stop") - 1)).alias("slot"))
             .join(about.select("number", "blocks", "step", "shift", "slots", "last"), "number")
             .select("number", "shard", "slot", F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("pass"),
                     F.pmod(F.pmod("slot", "blocks") * F.col("step") + F.col("shift"), "blocks").alias("block"),
                     F.when(F.col("slot") == F.col("slots") - 1, F.col("last")).otherwise(BLOCK_WORDS)
                     .alias("used")))
    placed = running_total(sizes.where("size > 0").select("row", "doc_id", "number", "size"),
                           F.col("number"), F.col("size"), ["doc_id", "row"], "start")
    end = F.col("start") + F.col("size")
    parts = placed.select(
        "row", "number", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                             F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    edge = F.col("block") * BLOCK_WORDS
    pieces = parts.join(slots, ["number", "block"]).select(
        "row", "pass", F.greatest(edge - F.col("start"), F.lit(0)).alias("from_word"),
        F.least(edge + F.col("used") - F.col("start"), F.col("size")).alias("to_word"), "shard", "slot")
    return (sizes.select("row", "doc_id", "source", "size", "source_size", "target"),
            pieces.where("to_word > from_word"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            words = split_words(part.column("text"))
            texts = []
            for i, spans in enumerate(part.columns[-1].to_pylist()):
                at, kept = words.bounds[i], []
                for s in sorted((s["from_word"], s["to_word"]) for s in spans):
                    if kept and kept[-1][1] == s[0]:
                        kept[-1][1] = s[1]
                    else:
                        kept.append(list(s))
                if kept == [[0, words.bounds[i + 1] - at]]:
                    texts.append(part.column("text")[i].as_py())
                else:
                    texts.append("\n".join(words.data[words.begin[at + a]:words.end[at + b - 1]]
                                           .tobytes().decode() for a, b in kept))
            place = part.schema.get_field_index("text")
            yield part.set_column(place, "text", pa.array(texts, pa.string())).drop_columns(part.schema.names[-1:])


def mix_documents(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], share: float,
                  seed: int = 0) -> DataFrame:
    """The mixture as documents: one row per document and pass that takes any of its words, with
    all columns of ``docs`` and the words taken as ``text`` (a wholly taken text is unchanged).
    ``n_chars``, where present, is counted anew."""
    _, pieces = plan_mixture(docs, weights, share, seed)
    spans = pieces.groupBy("row", "pass").agg(
        F.collect_list(F.struct("from_word", "to_word")).alias("spans"))
    joined = beside_row(docs).join(spans, "row").select("doc.*", F.col("spans").alias(spare_name(docs, "spans")))
    mixed = joined.mapInArrow(_cut, docs.schema)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed
