"""Resampling, token alignment and token files against brute force on whole small tables and on rows
made up here: nulls, empty and long texts, repeated and missing ids, clashing column names."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import alignment, elias_fano, importance, queries, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/{queries.VOCABULARY}", f"{FOLDER}/{queries.PIECES}"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

# Texts made up for the test.
ODD_ROWS = [(5, None), (None, "no id"), (5, "same id  twice\n  here "), (-3, ""), (9, "▁ a sign for spaces"),
            (2 ** 62, "<|endoftext|> in <s> a text <0x0A>"), (7, "long " * 30_000), (8, "x" * 5000), (10, "é 日本\x00"),
            (11, " ".join(f"word{i}" for i in range(40))), (12, " ".join(f"word{i}" for i in range(40)))]


@pytest.fixture()
def odd_rows(spark):
    rows = [(*row, "a", 1) for row in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, rank int").repartition(3)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _documents(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def _features(text):
    words = WORD.findall((text or "").translate(SMALL))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + pairs]


def _resampled(docs, target):
    """The definition of the draw, document by document."""
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_features(text)[1])
    for text in target:
        t.update(_features(text)[1])
    n, m = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in range(10000)]
    rows = []
    for doc_id, text in docs:
        words, found = _features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, words >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[:25 * len(able) // 100]
    ranks = defaultdict(list)
    for i, r in enumerate(drawn, 1):
        ranks[r].append(i)
    return Counter((*r[:4], ranks[r].pop(0) if ranks[r] else None) for r in rows)


def test_resampling_equals_its_definition(spark, folder):
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = Counter(tuple(r) for r in queries.resampled_documents(spark, folder).collect())
    assert got == _resampled(_documents(spark, folder), target)
    assert any(rank for *_, rank in got)


def test_resampling_of_odd_rows(spark, odd_rows):
    target = spark.createDataFrame([("word1 word2",), (None,)], "text string")
    ranked = importance.resample(odd_rows, target, percent=40)
    assert Counter(tuple(r) for r in ranked.collect()) != Counter()
    assert ranked.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    drawn = importance.drawn_documents(odd_rows, ranked)
    assert drawn.columns == odd_rows.columns and drawn.count() == 1  # 40% of the three long ones
    assert importance.resample(odd_rows.limit(0), target.limit(0)).count() == 0


@pytest.fixture(scope="module")
def libraries():
    plain, special = Tokenizer.from_file(BYTES), Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = True
    return plain, special, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def _aligned(text, libraries):
    """Groups and links of one text by comparing every token with every other."""
    a = libraries[0].encode(" " + text, add_special_tokens=False).ids if text else []
    b = libraries[2].encode(text) if text else []
    spelt = [[table[i] for i in ids] for table, ids in zip(_spellings(), (a, b))]
    if any(b"".join(s) != (" " + text).encode() for s in spelt if text):
        a, b, spelt = [], [], [[], []]
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
    groups, low = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        high = [end.index(cut, at) + 1 for end, at in zip(ends, low)]
        groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), low, high)))
        low = high
    begins = [[0, *end[:-1]] for end in ends]
    links, first = [], 0
    for i, (start, end) in enumerate(zip(begins[0], ends[0])):
        while ends[1][first] <= start:
            first += 1
        j = first
        while j < len(b) and begins[1][j] < end:
            links.append((a[i], b[j]))
            j += 1
    return len(a), len(b), groups, links


@cache
def _spellings():
    with open(BYTES, encoding="utf-8") as spec, open(PIECES, "rb") as model:
        aligner = alignment._aligner(spec.read(), model.read())
    return [side.spellings() for side in aligner.sides]


def _linked(docs, libraries):
    found = [(doc_id, *_aligned(text, libraries)) for doc_id, text in docs]
    held = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return Counter((doc_id, a, b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links),
                    sum(held[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for doc_id, a, b, groups, links in found)


def test_alignment_equals_comparing_all_tokens(spark, folder, libraries):
    got = Counter(tuple(r) for r in queries.token_links(spark, folder).collect())
    assert got == _linked(_documents(spark, folder), libraries)


@pytest.mark.parametrize("common_pairs", [0, 5, 1000])
def test_alignment_of_odd_rows_with_few_common_pairs(spark, odd_rows, libraries, common_pairs):
    got = alignment.link_report(odd_rows, BYTES, PIECES, common_pairs)
    assert Counter(tuple(r) for r in got.collect()) == _linked(ODD_ROWS, libraries)
    assert alignment.link_report(odd_rows.limit(0), BYTES, PIECES, common_pairs).count() == 0


def test_texts_are_encoded_once_for_the_report(spark, odd_rows, monkeypatch):
    encoded = []
    whole = alignment._vocabularies
    monkeypatch.setattr(alignment, "_vocabularies", lambda *given: encoded.append(given) or whole(*given))
    assert alignment.link_report(odd_rows, BYTES, PIECES).count() == len(ODD_ROWS) and len(encoded) == 1


def test_stored_links_of_small_and_large_vocabularies():
    small, large = [[3 << 32 | 65535, 65535 << 32], [], [7]], [[70_000 << 32 | 5], [1 << 32 | 80_000] * 2]
    for pairs, pack in ((small, lambda p: np.uint32(p >> 16 | p & 0xFFFF)), (large, np.int64)):
        links = [b"".join(pack(p).tobytes() for p in text) for text in pairs]
        found, bounds = alignment._unpacked(pa.RecordBatch.from_pydict({"links": links, "n_links": [*map(len, pairs)]}))
        assert [found[i:j].tolist() for i, j in zip(bounds, bounds[1:])] == pairs


def test_aligned_groups_are_returned_as_ids(spark, odd_rows, libraries):
    got = alignment.align_documents(odd_rows, BYTES, PIECES)
    assert got.columns == ["doc_id", "text", "rank", "groups"]
    for row in got.collect():
        want = [tuple([int(i) for i in side.split(",")] for side in g.split("|"))
                for g in _aligned(row.text, libraries)[2]]
        assert [(g.a, g.b) for g in row.groups] == want


def _filed(docs, libraries, end=2):
    """Starts, lengths and checksums per document; rows that share an id may be in any order."""
    rows, start = [], 0
    for doc_id, text in docs:
        ids = libraries[1].encode(text or "", add_special_tokens=False).ids + [end]
        rows.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    return rows


def _check_files(got, docs, libraries):
    got = sorted(got, key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(_filed(docs, libraries))
    assert [r.doc_id for r in got] == sorted((d for d, _ in docs), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_token_files_hold_what_the_library_encodes(spark, folder, libraries):
    _check_files(queries.token_file_index(spark, folder).collect(), _documents(spark, folder), libraries)


def test_token_files_of_odd_rows(spark, odd_rows, libraries, scratch):
    token_files.write_token_files(odd_rows, f"{scratch}/a", BYTES, 2, file_tokens=50)
    _check_files(token_files.read_token_files(spark, f"{scratch}/a").collect(), ODD_ROWS, libraries)
    token_files.write_token_files(odd_rows.limit(0), f"{scratch}/b", BYTES)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_a_document_is_found_in_its_file(spark, libraries, scratch):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(500)], "doc_id long, text string")
    token_files.write_token_files(docs, scratch + "/c", BYTES)
    for row in spark.read.format("binaryFile").load(scratch + "/c").where("length > 1").collect():
        file = token_files.unpack(bytes(row.content))
        (begin,), (end,) = file.bounds(np.array([0]))
        text = libraries[1].decode(file.ids[begin:end].tolist())
        assert text == f"text number {file.doc_ids()[0]}"


@pytest.mark.parametrize("count,top", [(0, 1), (1, 0), (1, 2 ** 64 - 1), (7, 2 ** 64 - 1), (3000, 5), (3000, 2 ** 45)])
def test_sorted_numbers_survive_coding(count, top):
    draw = np.random.default_rng(count + top % 7)
    numbers = np.sort(draw.integers(0, top, count, np.uint64, endpoint=True))
    coded = elias_fano.encode(numbers).to_bytes()
    read, end = elias_fano.decode(b"??" + coded, 2)
    assert end == len(coded) + 2 and (read.at(np.arange(count)) == numbers).all()
    if count == 3000:  # about two bits above the low ones, and a block of zeros at the end
        assert len(coded) * 8 / count <= 3 + max(0, math.log2(top / count)) + 1
