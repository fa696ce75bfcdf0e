"""States as of a moment and neighbours in order, against direct computation on rows made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators.sequences import as_of, neighbour_pairs


def test_as_of_finds_the_latest_state(spark):
    rng = random.Random(1)
    facts = sorted({(rng.choice("aab"), rng.randrange(60)) for _ in range(90)}) + [("c", 5)]
    states = sorted({(rng.choice("abd"), rng.randrange(5, 60)) for _ in range(25)})
    got = as_of(spark.createDataFrame(facts, "g string, at int"),
                spark.createDataFrame([(g, at, f"{g}{at}") for g, at in states], "g string, at int, name string"),
                ["g"], ["at"], F.floor(F.col("at") / 10))
    want = {}
    for g, at in facts:
        before = [s for h, s in states if h == g and s <= at]
        want[g, at] = f"{g}{max(before)}" if before else None
    assert {(r.g, r.at): r.held and r.held.name for r in got.collect()} == want
    assert got.count() == len(facts)


def test_neighbour_pairs_cross_blocks_and_keep_nulls(spark):
    values = ["x", None, "y", "y", "z", "x"]
    rows = [(1, 4 * i, v) for i, v in enumerate(values)] + [(2, 3, "alone")]
    got = neighbour_pairs(spark.createDataFrame(rows, "g int, at int, v string"), ["g"], ["at"], "v",
                          F.floor(F.col("at") / 10))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        str((1, a, b)) for a, b in zip(values, values[1:]))
