"""Sanitise texts by information theory: find personal data, then the terms that give it away.

Patterns find protected entities (mail and network addresses, card and phone numbers). Across the
corpus, the words of the texts that mention them are counted: a term that is mostly seen together
with an entity tells a reader who is meant even after the entity itself is gone. The measure is the
share of the entity's information that a term reveals, ``PMI(entity; term) / information(entity)``;
terms over the disclosure threshold are generalised wherever they stand in the texts that mention the
entity, and in all other texts too if they are seen more often with it than without.

Most addresses and numbers occur once, which says nothing about the words around them. Each kind of
entity therefore counts as an entity too, so that a name seen only in texts with mail addresses is
found although every address differs. A pair must also be seen together, in different surroundings,
more often than chance would bring about for any of the pairs compared.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import beside_row, spare_name, with_row
from starloom.llm.text_arrays import Words, chunks, hash_words, mix, split_words
from starloom.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
DISCLOSURE = 0.8
SURROUNDINGS = 4  # words on either side of a term; where they are the same, a passage was copied
FILTER_BITS = 1 << 26  # fixed size; a fuller filter lets more other words through, never fewer
WITNESSES = 16  # one in so many texts without entities shows early which words are common anyway
HELD_TERMS = 1 << 21  # words that a task holds before it sums them up
SENT_ROWS = 1 << 20  # a table of up to so many rows goes to every task instead of being shuffled

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # takes every run of digits whole, so no text is slow
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_IS_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at)  # what precedes a sign without a domain cannot begin an address
        at = text.find("@", max(end, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _NUMBERS.finditer(text):
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data by kind, then start; positions in characters."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", a, b) for a, b in _ips(text)]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", *m.span()))
    return found


def _terms(texts: pa.Array) -> Words:
    """The words of each text in lower case, without the punctuation around them."""
    words = split_words(texts, lower=True)
    place, mark = np.arange(len(words.data)), _IS_MARK[words.data]
    following = np.minimum.accumulate(np.where(mark, len(mark), place)[::-1])[::-1]
    preceding = np.maximum.accumulate(np.where(mark, -1, place))
    begin, end = following[words.begin], preceding[words.end - 1] + 1
    kept = begin < words.end
    doc = words.doc[kept]
    return Words(words.data, begin[kept], end[kept], doc, np.searchsorted(doc, np.arange(len(texts) + 1)))


def _outside(texts: pa.Array, words: Words, spans: list[list[tuple[str, int, int]]]) -> tuple[np.ndarray, ...]:
    """Which words touch no entity, and where all begin and end in characters of their text."""
    chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    first = chars[np.cumsum(lengths) - lengths]
    change = np.zeros(chars[-1] + 1, np.int64)
    for at, found in zip(first, spans):
        for _, a, b in found:
            change[at + a] += 1
            change[at + b] -= 1
    taken = np.append(0, np.cumsum(np.cumsum(change) > 0))
    begin, end = chars[words.begin], chars[words.end]
    return taken[begin] == taken[end], begin - first[words.doc], end - first[words.doc]


def _surroundings(words: Words, value: np.ndarray) -> np.ndarray:
    """A hash of the words around each word."""
    total = np.zeros(len(value), np.uint64)
    for step in range(1, min(SURROUNDINGS, len(value) - 1) + 1):
        same = words.doc[step:] == words.doc[:-step]
        total[step:] += np.where(same, mix(value[:-step] + np.uint64(step)), 0).astype(np.uint64)
        total[:-step] += np.where(same, mix(value[step:] - np.uint64(step)), 0).astype(np.uint64)
    return total.view(np.int64)


_SPAN = "struct<kind:string,start:int,end:int>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities of every text; for texts that have any, also hashes of the entities, of their kinds
    and of the other words, each once and with a hash of what surrounds it first. One in ``WITNESSES``
    of the other texts tells its words too."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in chunks(batch):
            texts = [t or "" for t in part.column("text").to_pylist()]
            spans = [find_entities(t) for t in texts]
            entities, terms, around = ([[] for _ in texts] for _ in range(3))
            digests = part.column("digest").to_pylist()
            some = [i for i, found in enumerate(spans) if found or digests[i] % WITNESSES == 0]
            if some:
                column = part.column("text").take(pa.array(some))
                words = _terms(column)
                free, _, _ = _outside(column, words, [spans[i] for i in some])
                value = hash_words(words)
                near, value = _surroundings(words, value), value.view(np.int64)
                for k, i in enumerate(some):
                    inside = slice(words.bounds[k], words.bounds[k + 1])
                    terms[i], at = np.unique(value[inside][free[inside]], return_index=True)
                    around[i] = near[inside][free[inside]][at]
                    keys = {kind for kind, _, _ in spans[i]} | {
                        "=" + re.sub(r"\s", "_", texts[i][a:b]) for _, a, b in spans[i]}
                    entities[i] = hash_words(split_words(
                        pa.array(sorted(keys), pa.string()), lower=True)).view(np.int64)
            yield pa.record_batch({
                "row": part.column("row"), "doc_id": part.column("doc_id"), "digest": part.column("digest"),
                "base": pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], span),
                "entities": pa.array(entities, pa.list_(pa.int64())),
                "terms": pa.array(terms, pa.list_(pa.int64())), "around": pa.array(around, pa.list_(pa.int64()))})


def _filter_of(terms: DataFrame) -> np.ndarray:
    """The column ``term`` as bits of a filter of fixed size, whose cells are merged by Spark."""
    cell = F.expr(f"pmod(term, {FILTER_BITS}L)")  # the size divides 2**64, so the sign is no matter
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    filled = (terms.select(cell.alias("cell")).distinct()
              .groupBy(F.floor(F.col("cell") / 8).cast("int").alias("byte"))
              .agg(F.sum(F.expr("shiftright(128, cast(cell % 8 as int))")).alias("bits")).toArrow())
    bits[filled.column("byte").to_numpy()] = filled.column("bits").to_numpy().astype(np.uint8)
    return bits


def _passing(allowed: np.ndarray, value: np.ndarray) -> np.ndarray:
    cell = (value % np.uint64(FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(allowed[cell >> 3] & (128 >> (cell & 7)))


def _term_counter(terms: np.ndarray):
    """Count in how many texts each word occurs that the filter of candidate terms lets through."""
    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        term, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        return pa.record_batch({"term": pa.array(term), "n": pa.array(n, pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in chunks(batch):
                words = _terms(part.column("text"))
                value = hash_words(words)
                hit = _passing(terms, value)
                seen = np.unique(np.stack([words.doc[hit].astype(np.int64), value[hit].view(np.int64)]), axis=1)
                held.append(seen[1])
                if sum(map(len, held)) >= HELD_TERMS:
                    yield summed(held)
                    held = []
        yield summed(held)
    return count


def _term_finder(terms: np.ndarray):
    """Every place outside an entity of the words that the filter of revealing terms lets through."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = part.column("text")
                words = _terms(texts)
                value = hash_words(words)
                hit = _passing(terms, value)
                spans = [[] for _ in range(len(texts))]
                for i in np.unique(words.doc[hit]).tolist():
                    spans[i] = find_entities(texts[i].as_py())
                free, start, end = _outside(texts, words, spans)
                hit = hit[free[hit]]
                yield pa.record_batch({
                    "row": part.column("row").take(pa.array(words.doc[hit])),
                    "term": pa.array(value[hit].view(np.int64)),
                    "start": pa.array(start[hit], pa.int32()), "end": pa.array(end[hit], pa.int32())})
    return find


def _sent(table: DataFrame) -> DataFrame:
    """A stored table, marked to go to every task if it is small."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def _revealing_terms(texts: DataFrame, found: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """``term`` and ``group`` of all revealing terms, with ``mostly`` where a term is seen more often
    with the group than without; and each ``row`` with the groups of entities that it mentions."""
    first = found.groupBy("digest").agg(F.min("row").alias("row")).select("row").checkpoint()
    rows = float(max(first.count(), 1))
    once = _sent(first)

    # Entities of exactly the same texts go with every term alike and are counted as one. An entity
    # of a single text shows no term twice, so only its kind can tell.
    mentions = found.select("row", F.explode("entities").alias("entity"))
    repeated = (mentions.join(once, "row", "left_semi").groupBy("entity")
                .agg(F.count("*").alias("mentions"), F.bit_xor(F.xxhash64("row")).alias("group"))
                .where("mentions > 1").checkpoint())
    groups = mentions.join(_sent(repeated), "entity").select("row", "group", "mentions").distinct().checkpoint()
    pairs = (groups.join(once, "row", "left_semi").join(found.select("row", "terms", "around"), "row")
             .select("group", "mentions", F.explode(F.arrays_zip("terms", "around")).alias("t"))
             .groupBy("group", "mentions", F.col("t.terms").alias("term"), "t.around").agg(F.count("*").alias("n"))
             .groupBy("group", "mentions", "term")
             .agg(F.sum("n").alias("together"), F.count("*").alias("different")).checkpoint())

    # The first text shared by a pair is why the pair is looked at; only further ones are evidence.
    # By Chernoff's bound, chance shows a pair with this much evidence less than once in all pairs.
    needed = float(np.log(max(pairs.count(), 1)))
    chance = F.col("mentions") / rows
    information = -F.log(chance)
    hits = F.col("different") - 1
    possible = pairs.where((hits > 0) & (information > 0) & (hits * information >= needed))

    # A term over this limit is too common to reveal the entity. Most are over it in the texts whose
    # words are known already, so only few have to be counted in all texts.
    limit = F.col("together") * F.exp((1 - threshold) * information) * (1 + 1e-9)
    known = (found.join(once, "row", "left_semi").select(F.explode("terms").alias("term"))
             .groupBy("term").agg(F.count("*").alias("known")))
    possible = possible.join(known, "term").where(F.col("known") <= limit).drop("known").checkpoint()
    seen = (texts.join(once, "row", "left_semi").select("text")
            .mapInArrow(_term_counter(_filter_of(possible)), "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("seen")))
    misses = F.col("seen") - F.col("together")
    evidence = hits * F.log(hits / (hits + misses) / chance) + F.when(
        misses > 0, misses * F.log(misses / (hits + misses) / (1 - chance))).otherwise(0.0)
    pmi = F.log(F.col("together") / F.col("seen") / chance)
    revealing = (possible.join(seen, "term")
                 .where((pmi >= threshold * information) & (evidence >= needed - 1e-9))
                 .select("term", "group", (F.col("together") > misses).alias("mostly")).checkpoint())
    return revealing, groups.select("row", "group")


def find_disclosures(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """Personal data and revealing terms of every whole text.

    Returns ``row`` (position in ``docs``), ``doc_id``, ``base`` (entities by kind, then start) and
    ``terms`` (occurrences of revealing terms outside the entities, kind ``term``), both lists of
    ``kind``, ``start``, ``end`` in characters, ``end`` exclusive. All counts are of different
    texts, so copies of a text add nothing. Null and empty texts have no spans.
    """
    checkpoint_root(docs.sparkSession)
    texts = with_row(docs.select("doc_id", "text")).select("row", "doc_id", "text")
    found = texts.withColumn("digest", F.xxhash64("text")).mapInArrow(
        _find, f"row long, doc_id long, digest long, base array<{_SPAN}>, entities array<long>, "
               "terms array<long>, around array<long>").checkpoint()
    revealing, groups = _revealing_terms(texts, found, threshold)
    places = (texts.select("row", "text").mapInArrow(
        _term_finder(_filter_of(revealing)), "row long, term long, start int, end int")
        .join(_sent(revealing), "term"))
    terms = (places.join(groups.withColumn("mentioned", F.lit(True)), ["row", "group"], "left")
             .where(F.col("mostly") | F.col("mentioned"))
             .select("row", F.struct(F.lit("term").alias("kind"), "start", "end").alias("span"))
             .groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("terms")))
    return found.select("row", "doc_id", "base").join(terms, "row", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")))


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            texts = part.column("text").to_pylist()
            for i, spans in enumerate(part.columns[-1].to_pylist()):
                if spans:
                    out, at = [], 0
                    for a, b, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
                        if a >= at:
                            out += [texts[i][at:a], f"[{kind.upper()}]"]
                        at = max(at, b)
                    texts[i] = "".join(out) + texts[i][at:]
            place = part.schema.get_field_index("text")
            yield part.set_column(place, "text", pa.array(texts, pa.string())).drop_columns(part.schema.names[-1:])


def sanitise(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced by their kind in brackets. All rows
    and columns stay; ``n_chars``, where present, is counted anew."""
    spans = (find_disclosures(docs, threshold).select("row", F.concat("base", "terms").alias("spans"))
             .where(F.size("spans") > 0))
    clean = (beside_row(docs).join(spans, "row", "left")
             .select("doc.*", F.col("spans").alias(spare_name(docs, "spans"))).mapInArrow(_redact, docs.schema))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
