"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

Each word enters the network as evidence from labelled texts: how much more often the word, and the
characters it begins with, stand in toxic ones. The network reads overlapping windows in both
directions, pools them by attention, and the most toxic window decides. It is trained in numpy on a
bounded sample of labelled texts; the evidence counts cover all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import with_row
from starloom.llm.text_arrays import chunks, hash_beginnings, split_words
from starloom.session import checkpoint_root

WINDOW, STRIDE = 32, 16
HIDDEN = 8
BEGINNINGS = [None, 4, 6]  # the whole word and its first bytes
CELLS = 1 << 18  # evidence counters per kind of input
SAMPLE_TEXTS = 2000  # labelled texts of either kind that train the network
ROUNDS, STEPS, BATCH = 3, 250, 96
_SMOOTH = 4.0
_SCORED_WINDOWS = 2048


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counter of each word's inputs (words, kinds) and each text's range of words."""
    words = split_words(texts, lower=True)
    hashes = hash_beginnings(words, BEGINNINGS)
    cells = np.stack([(h % np.uint64(CELLS)).astype(np.int64) + i * CELLS for i, h in enumerate(hashes)], 1)
    return cells, words.bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, CELLS * len(BEGINNINGS)), np.int64)
    for batch in batches:
        for part in chunks(batch):
            cells, bounds = _cells(part.column("text"))
            for label, a, b in zip(part.column("label").to_pylist(), bounds[:-1], bounds[1:]):
                seen[label, cells[a:b].ravel()] += 1
    cell = np.flatnonzero(seen.any(0))
    yield pa.record_batch({"cell": pa.array(cell), "clean": pa.array(seen[0, cell]),
                           "toxic": pa.array(seen[1, cell])})


def _evidence(clean: np.ndarray, toxic: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed log odds of toxic against clean texts, 0 for unseen inputs."""
    share = totals[1] / max(totals.sum(), 1)
    return (np.log((toxic + _SMOOTH * share) / (clean + _SMOOTH * (1 - share)))
            - np.log(share / (1 - share))).astype(np.float32) / 3


class Network:
    """The recurrent network; weights are plain arrays, so that it travels to tasks as it is."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.w = {}
        for d in "fb":  # forward and backward reading
            self.w[f"x{d}"] = rng.normal(0, 0.5, (inputs, 3 * hidden))
            self.w[f"h{d}"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
            self.w[f"c{d}"] = np.zeros(3 * hidden)
        self.w["focus"] = rng.normal(0, 0.3, 2 * hidden)
        self.w["out"] = rng.normal(0, 0.3, 2 * hidden)
        self.w["bias"] = np.zeros(1)
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _read(self, x: np.ndarray, d: str, kept: list | None) -> np.ndarray:
        """States (steps, windows, hidden) of one direction; ``kept`` collects what learning needs."""
        n = self.hidden
        u = self.w[f"h{d}"]
        given = x @ self.w[f"x{d}"] + self.w[f"c{d}"]
        h = np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            back = h @ u
            gates = 1 / (1 + np.exp(-(given[t, :, :2 * n] + back[:, :2 * n])))
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n:] + reset * back[:, 2 * n:])
            if kept is not None:
                kept.append((t, h, keep, reset, new, back[:, 2 * n:]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, mask: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Toxicity of windows ``x`` (steps, windows, inputs); ``mask`` marks real words."""
        steps = {d: [] if kept is not None else None for d in "fb"}
        states = np.concatenate([self._read(x, d, steps[d]) for d in "fb"], 2)
        weight = np.exp(np.where(mask, states @ self.w["focus"], -30))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if kept is not None:
            kept |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, backwards through time."""
        kept: dict = {}
        error = (1 / (1 + np.exp(-self.logits(x, mask, kept))) - label) / len(label)
        states, weight, n = kept["states"], kept["weight"], self.hidden
        g = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.w["out"]
        focus = weight * ((states - kept["pooled"]) * pooled).sum(2)
        g["focus"] = np.einsum("tb,tbh->h", focus, states)
        to_states = weight[:, :, None] * pooled + focus[:, :, None] * self.w["focus"]
        for i, d in enumerate("fb"):
            u, down = self.w[f"h{d}"], np.zeros((x.shape[1], n), np.float32)
            g[f"x{d}"], g[f"h{d}"], g[f"c{d}"] = (np.zeros_like(self.w[k + d]) for k in "xhc")
            for t, h, keep, reset, new, back in reversed(kept["steps"][d]):
                down = down + to_states[t, :, i * n:(i + 1) * n]
                at_new = down * (1 - keep) * (1 - new ** 2)
                at_keep = down * (h - new) * keep * (1 - keep)
                at_reset = at_new * back * reset * (1 - reset)
                given = np.concatenate([at_keep, at_reset, at_new], 1)
                own = np.concatenate([at_keep, at_reset, at_new * reset], 1)
                g[f"x{d}"] += x[t].T @ given
                g[f"c{d}"] += given.sum(0)
                g[f"h{d}"] += h.T @ own
                down = down * keep + own @ u.T
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int = STEPS,
              seed: int = 0, rate: float = 0.02) -> None:
        """Adam on batches with as many toxic as clean windows."""
        rng = np.random.default_rng(seed)
        kinds = [np.flatnonzero(label == k) for k in (0, 1)]
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(k, BATCH // 2) for k in kinds])
            for k, g in self.gradients(x[:, pick], mask[:, pick], label[pick]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                self.w[k] = (self.w[k] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window: every ``STRIDE`` words until a window reaches the end."""
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return bounds[text] + place * STRIDE, text


def _fill(evidence: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = first + np.arange(WINDOW)[:, None]
    mask = at < stop
    return evidence[np.minimum(at, len(evidence) - 1)] * mask[:, :, None], mask


def _scorer(table: np.ndarray, network: Network, scale: tuple[float, float], empty: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                cells, bounds = _cells(part.column("text"))
                evidence = table[cells]
                first, text = _windows(bounds)
                worst = np.full(part.num_rows, -np.inf)
                for i in range(0, len(first), _SCORED_WINDOWS):
                    t = text[i:i + _SCORED_WINDOWS]
                    x, mask = _fill(evidence, first[i:i + _SCORED_WINDOWS], bounds[t + 1])
                    np.maximum.at(worst, t, network.logits(x, mask))
                level = 1 / (1 + np.exp(-np.clip(scale[0] * worst + scale[1], -30, 30)))
                yield pa.record_batch({"row": part.column("row"), "doc_id": part.column("doc_id"),
                                       "score": pa.array(np.where(np.isinf(worst), empty, level))})
    return score


def _calibrate(logit: np.ndarray, label: np.ndarray, odds: float) -> tuple[float, float]:
    """Slope and shift that turn a text's highest logit into a probability (logistic regression);
    ``odds`` corrects for the sample's share of toxic texts."""
    slope, shift = 1.0, 0.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-(slope * logit + shift)))
        slope -= 0.1 * (((p - label) * logit).mean() + 0.01 * slope)
        shift -= 0.1 * (p - label).mean()
    return float(slope), float(shift + odds)


def _learn(x: np.ndarray, mask: np.ndarray, bounds: np.ndarray,
           label: np.ndarray) -> tuple[Network, np.ndarray, np.ndarray]:
    """Train on one window of each text: at first the one with the strongest evidence, then the one
    the network finds most toxic, so that it learns from its own false alarms. Returns the network,
    each text's highest logit and its label."""
    network = Network(x.shape[2])
    level = (np.maximum(x, 0) ** 2).sum((0, 2))
    for seed in range(ROUNDS):
        worst = np.array([a + level[a:b].argmax() for a, b in zip(bounds[:-1], bounds[1:])])
        network.train(x[:, worst], mask[:, worst], label, seed=seed)
        level = np.concatenate([network.logits(x[:, i:i + _SCORED_WINDOWS], mask[:, i:i + _SCORED_WINDOWS])
                                for i in range(0, x.shape[1], _SCORED_WINDOWS)])
    return network, np.maximum.reduceat(level, bounds[:-1]), label


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Probability (``score``, 0 to 1) that each whole text is toxic, with ``row`` and ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0, 1 or null); only documents where ``training`` is
    true teach. Texts without words, and null ones, get the share of toxic texts among the labels.
    If the labels are all of one kind, or none, every text gets that share (0 without labels).
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    lessons = with_row(docs.where(training).select("doc_id", "text")).select("row", "doc_id", "text")
    checkpoint_root(spark)
    marked = lessons.select("row", "doc_id").join(known, "doc_id").checkpoint()
    totals = np.zeros(2)
    for r in marked.groupBy("label").count().collect():
        totals[r["label"]] = r["count"]
    share = float(totals[1] / totals.sum()) if totals.sum() else 0.0
    texts = with_row(docs.select("doc_id", "text")).select("row", "doc_id", "text")
    if not totals.all():
        return texts.select("row", "doc_id", F.lit(share).alias("score"))

    counts = np.zeros((2, CELLS * len(BEGINNINGS)))
    found = (lessons.select("row", "text").join(marked.select("row", "label"), "row")
             .select("text", "label").mapInArrow(_count, "cell long, clean long, toxic long")
             .groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    cell = found.column("cell").to_numpy()
    counts[0, cell], counts[1, cell] = found.column("clean").to_numpy(), found.column("toxic").to_numpy()

    xs, masks, starts, ys = [], [], [], []
    chosen = [marked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id", "row")
              .limit(SAMPLE_TEXTS).select("row", "label") for label in (0, 1)]
    samples = (lessons.select("row", "text").join(F.broadcast(chosen[0].union(chosen[1])), "row")
               .toArrow().sort_by("row"))
    for label in (0, 1):
        sample = samples.filter(pc.equal(samples.column("label"), label))
        for part in (p for b in sample.to_batches() for p in chunks(b)):
            cells, bounds = _cells(part.column("text"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a < b:
                    own = [counts[k][cells[a:b]] - (k == label) for k in (0, 1)]  # without this text
                    first, _ = _windows(np.array([0, b - a]))
                    x, mask = _fill(_evidence(*own, totals), first, np.full(len(first), b - a))
                    xs.append(x)
                    masks.append(mask)
                    ys.append(label)
                    starts.append(x.shape[1])
    if len(set(ys)) < 2:
        return texts.select("row", "doc_id", F.lit(share).alias("score"))
    network, logit, y = _learn(np.concatenate(xs, 1), np.concatenate(masks, 1),
                               np.append(0, np.cumsum(starts)), np.array(ys, np.float32))
    odds = np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    scale = _calibrate(logit, y, odds)
    table = spark.sparkContext.broadcast(_evidence(*counts, totals))
    return texts.mapInArrow(_Scoring(table, network, scale, share), "row long, doc_id long, score double")


class _Scoring:
    """Scores the texts of one task with the shared evidence table."""

    def __init__(self, table, network: Network, scale: tuple[float, float], empty: float) -> None:
        self.table, self.rest = table, (network, scale, empty)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scorer(self.table.value, *self.rest)(batches)
