"""Class-based n-gram language model: words fall into classes by exchange clustering, and a text is
scored by class transitions and word emissions.

Every word count covers the whole training corpus and stays distributed. Only two bounded tables
reach the driver: words with a fixed share of all tokens, whose number that share limits.

* Words above ``CLUSTER_SHARE`` are clustered one by one, all others by their ending, as a start. Then
  every other word moves to the class that its own neighbours in the whole corpus make likeliest.
  Only words that the corpus lacks are left with the class of their ending.
* Counts and classes of words above ``SHARED_SHARE`` travel to every task; those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import with_row
from starloom.llm.text_arrays import Words, chunks, hash_words, mix, split_words
from starloom.session import checkpoint_root

CLUSTER_SHARE = 4e-4  # at most 2,500 words
SHARED_SHARE = 1e-6  # at most a million words
ENDINGS = 512
CLASSES = 48
SWEEPS = 8
FLUSH_WORDS = 1 << 20  # distinct words a task gathers before it passes their counts on
_END = np.uint64(1)  # the token after the last word of a text


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with one end per text, each token's ending group and each text's end position."""
    ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    tokens = np.full(len(words.begin) + len(ends), _END)
    endings = np.zeros(len(tokens), np.int64)
    at = np.arange(len(words.begin)) + words.doc
    tokens[at] = hash_words(words)
    tail = np.zeros(len(words.begin), np.uint64)
    for k in (1, 2, 3):
        place = words.end - k
        tail = tail * np.uint64(256) + np.where(
            place >= words.begin, words.data[np.maximum(place, 0)], 0).astype(np.uint64)
    endings[at] = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    return tokens, endings, ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pd.Series] = []
    size = 0

    def passed_on() -> pa.RecordBatch:
        total = pd.concat(held).groupby(level=[0, 1]).sum()
        return pa.record_batch({"word": pa.array(total.index.get_level_values(0)),
                                "ending": pa.array(total.index.get_level_values(1), pa.int32()),
                                "n": pa.array(total.to_numpy(), pa.int64())})

    for batch in batches:
        for part in chunks(batch):
            tokens, endings, _ = _tokens(split_words(part.column("text"), lower=True))
            word, first, n = np.unique(tokens, return_index=True, return_counts=True)
            held.append(pd.Series(n, [word.view(np.int64), endings[first]]))
            size += len(word)
            if size > FLUSH_WORDS:
                yield passed_on()
                held, size = [], 0
    if held:
        yield passed_on()


class _Units:
    """Clustered units: frequent words first, then word endings; the end of a text is a word."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.sort(words)
        self.size = len(words) + ENDINGS

    def of(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return endings
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words) + endings)


def _pair_counter(units: _Units):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=8 << 20):
                tokens, endings, ends = _tokens(split_words(part.column("text"), lower=True))
                unit = units.of(tokens, endings)
                before = np.roll(unit, 1)
                before[np.append(0, ends[:-1] + 1)] = unit[ends[-1]]  # a text starts after an end
                pair, n = np.unique(before * units.size + unit, return_counts=True)
                yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(n)})
    return count


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign every unit to a class by exchange clustering.

    ``pairs[a, b]`` counts unit ``b`` after unit ``a``. Units start in classes by frequency; then
    each unit in turn moves to the class that gives the class bigram model the highest likelihood,
    until a sweep moves none or ``sweeps`` are done. Unseen units join class 0.
    """
    size = len(pairs)
    total = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-total, kind="stable")
    group = np.zeros(size, np.int64)
    group[order] = np.arange(size) % classes
    member = np.eye(classes)[group]
    counts = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for u in order[total[order] > 0]:
            old = group[u]
            after = np.bincount(group, pairs[u], classes)
            before = np.bincount(group, pairs[:, u], classes)
            own = pairs[u, u]
            after[old] -= own
            before[old] -= own
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= own
            # likelihood change in each class's row, column and corner when u joins it
            row, column = counts + after, counts + before[:, None]
            change = (gain(row) - gain(counts)).sum(1) + (gain(column) - gain(counts)).sum(0)
            corner = np.diag(counts)
            change += (gain(corner + after + before + own) - gain(corner + after)
                       - gain(corner + before) + gain(corner))
            out, into = counts.sum(1) + before, counts.sum(0) + after
            change -= gain(out + after.sum() + own) - gain(out)
            change -= gain(into + before.sum() + own) - gain(into)
            new = int(np.argmax(change))
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += own
            group[u] = new
            moved += new != old
        if not moved:
            break
    return group


def _neighbour_counter(units: _Units, group: np.ndarray):
    """Count the classes before and after each word; ``seen`` holds the count times 128 plus the class,
    to which ``CLASSES`` is added for the word after."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=8 << 20):
                tokens, endings, ends = _tokens(split_words(part.column("text"), lower=True))
                label = group[units.of(tokens, endings)]
                starts = np.append(0, ends[:-1] + 1)
                before, after = np.roll(label, 1), np.roll(label, -1)
                before[starts], after[ends] = label[ends], label[starts]
                word, at = np.unique(tokens, return_inverse=True)
                key, n = np.unique(np.append(at * 128 + before, at * 128 + CLASSES + after), return_counts=True)
                yield pa.record_batch({"word": pa.array(word[key // 128].view(np.int64)),
                                       "seen": pa.array(n * 128 + key % 128)})
    return count


def _class_chooser(units: _Units, group: np.ndarray, weight: np.ndarray):
    """The likeliest class of each word, from neighbour counts in the order of words. Clustered words
    and the end of a text keep theirs."""
    def chosen(word: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        label = np.add.reduceat((seen // 128)[:, None] * weight[seen % 128], starts).argmax(1)
        word = word[starts]
        unit = units.of(word.view(np.uint64), np.zeros(len(word), np.int64))
        fixed = (unit < len(units.words)) | (word.view(np.uint64) == _END)
        return pa.record_batch({"word": pa.array(word),
                                "class": pa.array(np.where(fixed, group[unit], label), pa.int32())})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, seen = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            word = np.append(word, batch.column("word").to_numpy())
            seen = np.append(seen, batch.column("seen").to_numpy())
            whole = int(np.searchsorted(word, word[-1])) if len(word) else 0  # the last word may go on
            if whole:
                yield chosen(word[:whole], seen[:whole])
                word, seen = word[whole:], seen[whole:]
        if len(word):
            yield chosen(word, seen)
    return choose


def _labeller(units: _Units, group: np.ndarray, shared: np.ndarray, shared_n: np.ndarray, shared_class: np.ndarray):
    """The class of each token as a byte; words to be joined have that of their ending for now."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(shared_n + 1.0)
        for batch in batches:
            for part in chunks(batch):
                tokens, endings, ends = _tokens(split_words(part.column("text"), lower=True))
                labels = group[units.of(tokens, endings)]
                known, emitted = np.zeros(len(tokens), bool), np.zeros(len(tokens))
                if len(shared):
                    at = np.minimum(np.searchsorted(shared, tokens), len(shared) - 1)
                    known = shared[at] == tokens
                    emitted = np.where(known, logs[at], 0.0)
                    labels = np.where(known, shared_class[at], labels)
                starts = np.append(0, ends[:-1] + 1)
                sizes = ends - starts + 1
                cut = pa.array(np.append(0, np.cumsum(~known)[ends]).astype(np.int32))
                place = np.arange(len(tokens)) - np.repeat(starts, sizes)
                data = labels.astype(np.uint8).tobytes()
                yield pa.record_batch({
                    "row": part.column("row"), "learn": part.column("learn"), "n_tokens": pa.array(sizes),
                    "n_shared": pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    "emitted": pa.array(np.add.reduceat(emitted, starts)),
                    "labels": pa.array([data[a:b + 1] for a, b in zip(starts, ends)], pa.binary()),
                    "rare": pa.ListArray.from_arrays(cut, pa.array(tokens[~known].view(np.int64))),
                    "place": pa.ListArray.from_arrays(cut, pa.array(place[~known].astype(np.int32)))})
    return label


def _relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the joined classes in their places."""
    for batch in batches:
        labels = batch.column("labels").to_pylist()
        for i, (place, joined) in enumerate(zip(batch.column("place"), batch.column("class"))):
            if place.is_valid:
                new = np.frombuffer(labels[i], np.uint8).copy()
                new[place.values.to_numpy()] = joined.values.to_numpy()
                labels[i] = new.tobytes()
        at = batch.schema.get_field_index("labels")
        yield batch.set_column(at, "labels", pa.array(labels, pa.binary())).drop_columns(["place", "class"])


def _moves(labels: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class before each token, its own class, and where each text starts."""
    texts = labels.to_pylist()
    own = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64) - 1
    starts = np.append(0, ends[:-1] + 1)
    before = np.roll(own, 1)
    before[starts] = own[ends]
    return before, own, starts


def _move_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES ** 2, np.int64)
    for batch in batches:
        if batch.num_rows:
            before, own, _ = _moves(batch.column("labels"))
            total += np.bincount(before * CLASSES + own, minlength=CLASSES ** 2)
    pair = np.flatnonzero(total)
    yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(total[pair])})


def _scorer(step: np.ndarray, spread: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                before, own, starts = _moves(batch.column("labels"))
                yield batch.drop_columns(["labels"]).append_column(
                    "classes", pa.array(np.add.reduceat(step[before, own] - spread[own], starts)))
    return score


def _steps(moves: np.ndarray) -> np.ndarray:
    """log10 of the chance of each class after each class, smoothed towards the class's frequency."""
    size = moves.sum(0)
    share = (size + 1) / (size + 1).sum()
    return np.log10((moves + CLASSES * share) / (moves.sum(1, keepdims=True) + CLASSES))


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score whole texts by a class bigram model learned from the rows where ``training`` is true.

    Letters A-Z are folded to lower case; words are runs outside ``\\x20`` and ``\\x09-\\x0D``, and
    every text closes with one end token. Returns ``row`` (position in ``docs``), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word frequencies) and ``score``, the model's log10 probability: for each token the
    chance of its class after the class before, smoothed towards the class's frequency, times the
    token's add-one share of its class, where all unseen words of a class count as one. A null or
    empty text is a lone end token. Without training rows all words are unseen.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    learn = docs.where(training).select("text")
    counts = (learn.mapInArrow(_count, "word long, ending int, n long")
              .groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    frequent = counts.where(F.col("n") >= max(CLUSTER_SHARE * total, 1)).select("word").toArrow()
    units = _Units(frequent.column("word").to_numpy().view(np.uint64))
    pairs = np.zeros(units.size ** 2)
    found = (learn.mapInArrow(_pair_counter(units), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(units.size, -1)
    group = exchange_classes(pairs)

    # How much each class before and after a word speaks for each class of the word itself.
    member = np.eye(CLASSES)[group]
    moves = member.T @ pairs @ member
    step = _steps(moves)
    weight = np.concatenate([step - np.log10(moves.sum(0) + 1), step.T])
    classes = (learn.mapInArrow(_neighbour_counter(units, group), "word long, seen long")
               .repartition("word").sortWithinPartitions("word")
               .mapInArrow(_class_chooser(units, group, weight), "word long, class int"))
    model = counts.join(classes, "word").select("word", "n", "class").checkpoint()

    is_shared = F.col("n") >= max(SHARED_SHARE * total, 1)
    shared = model.where(is_shared).toArrow()
    words = shared.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    labelled = with_row(docs.select("text", F.coalesce(training, F.lit(False)).alias("learn"))).mapInArrow(
        _labeller(units, group, words[order], shared.column("n").to_numpy()[order],
                  shared.column("class").to_numpy()[order]),
        "row long, learn boolean, n_tokens long, n_shared long, emitted double, labels binary, "
        "rare array<long>, place array<int>").checkpoint()
    rare = (labelled.select("row", F.explode(F.arrays_zip("rare", "place")).alias("t"))
            .select("row", F.col("t.rare").alias("word"), "t.place").join(model.where(~is_shared), "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_emitted"),
                                F.collect_list(F.struct("place", "class")).alias("t")))
    labelled = (labelled.drop("rare", "place").join(rare, "row", "left").select(
        "row", "learn", "n_tokens", (F.col("n_shared") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("emitted") + F.coalesce("rare_emitted", F.lit(0.0))).alias("emitted"), "labels", "t.place", "t.class")
        .mapInArrow(_relabel, "row long, learn boolean, n_tokens long, n_known long, emitted double, labels binary")
        .checkpoint())

    moves = np.zeros(CLASSES ** 2)
    for r in (labelled.where("learn").select("labels").mapInArrow(_move_counter, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        moves[r["pair"]] = r["n"]
    moves = moves.reshape(CLASSES, -1)
    kinds = np.zeros(CLASSES)  # distinct training words of each class, for the add-one share
    for r in model.groupBy("class").count().collect():
        kinds[r["class"]] = r["count"]
    scored = labelled.drop("learn").mapInArrow(
        _scorer(_steps(moves), np.log10(moves.sum(0) + kinds + 1)),
        "row long, n_tokens long, n_known long, emitted double, classes double")
    return scored.select(
        "row", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("emitted") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("emitted") + F.col("classes")).alias("score"))
