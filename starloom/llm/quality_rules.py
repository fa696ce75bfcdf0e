"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text (length, symbols, stop words, repetition, lines). Texts are
measured once, with built-in expressions only, and every verdict is a comparison on those measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.mixing import WORD

WINDOW = 5  # words in a repeated passage
SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
OTHER_SCRIPTS = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]"  # all languages with stop words use Latin letters
STOP_WORDS = (
    # English
    "the of and to in a is that it for on was be with as this by are from or an at not "
    # German
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an "
    # French
    "de la le et les en un du une que est pour qui dans par plus pas au sur il "
    # Spanish
    "el y los se del las por con no su para al lo como más pero sus le ya o "
    # Italian and Portuguese
    "di che il non per una sono della con gli os um uma não em do da dos "
    # Dutch, Danish, Norwegian and Swedish
    "het een van dat niet zijn op og er det til ikke som och att är inte på "
    # Polish and Czech
    "nie się na jest że jak je že ve "
    # Finnish, Hungarian and Turkish
    "ja ei että oli az és egy hogy nem ve bir bu için ile "
    # Romanian, Indonesian and Vietnamese
    "și nu cu din yang dan di untuk dengan và của là có không"
).split()


class Rule(NamedTuple):
    """``measure`` must lie in ``[least, most]`` for texts of ``from_words`` words or more. A ratio
    over ``n_latin_words`` leaves out texts that are mostly in other scripts."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.1),
    Rule("stop_word_share", "n_stop_words / n_latin_words", least=0.02, from_words=50),
    Rule("stuttered_word_share", "n_stuttered / n_words", most=0.3),
    Rule("repeated_line_share", "n_dup_lines / n_lines", most=0.5),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(hashes: Column) -> Column:
    """A hash of every run of ``WINDOW`` words; none for shorter texts."""
    return F.when(F.size(hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given the window hashes.

    Most texts have no such window, which a count of distinct hashes shows. In the others the
    hashes are sorted with their position in the low bits, so that equal windows become
    neighbours; candidates are then compared by their full hash.
    """
    def covered(w: Column) -> Column:
        mask = F.pow(F.lit(2.0), F.length(F.bin(F.size(w)))).cast("long") - 1
        return _let(mask, lambda low: _let(F.sort_array(F.transform(
            w, lambda x, i: x.bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i.cast("long")))),
            lambda s: count_words(w, s, low)))

    def count_words(w: Column, s: Column, low: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            near = F.shiftrightunsigned(a.bitwiseXOR(b), 1) <= F.shiftrightunsigned(low, 1)
            full = F.get(w, a.bitwiseAND(low).cast("int")) == F.get(w, b.bitwiseAND(low).cast("int"))
            return F.coalesce(near & full, F.lit(False))

        twice = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))
        at = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))
        zero = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(at, zero, lambda a, p: F.struct(
            (p + WINDOW).alias("until"), (a["n"] + p + WINDOW - F.greatest(p, a["until"])).alias("n")),
            lambda a: a["n"])

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _let(windows, covered))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text in one struct column ``measures``.

    Counts are ``long``; a null text counts as empty, and an empty text has zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES + "+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    stops = [F.xxhash64(F.lit(w)) for w in dict.fromkeys(STOP_WORDS)]
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def on_lines(x: Column) -> list[Column]:
        return [F.size(x).alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")]

    def of(kind: str) -> Column:
        return F.regexp_count(text, F.lit(kind))

    # Letters of other scripts take two bytes or more, so most texts need no closer look.
    word_chars = F.length(text) - of(SPACES)
    other = _let(word_chars, lambda n: F.when(
        2 * (F.octet_length(text) - F.length(text)) > n, 2 * of(OTHER_SCRIPTS) > n).otherwise(False))

    h, w = F.col("_hashes"), F.col("_windows")
    counted = docs.select(
        "*", hashes.alias("_hashes"), _let(lines, lambda x: F.struct(*on_lines(x))).alias("_lines"),
        word_chars.alias("_word_chars"), of(SYMBOLS).alias("_symbols"), other.alias("_other")
    ).select("*", window_hashes(h).alias("_windows")).select(
        "*", F.size(h).alias("_words"), repeated_words(w).alias("_repeated"),
        F.when(F.col("_other"), 0).otherwise(F.size(h)).alias("_latin"),
        F.size(F.filter(h, lambda x: x.isin(*stops))).alias("_stops"),
        F.size(F.filter(h, lambda x, i: F.coalesce(x == F.get(h, i - 1), F.lit(False))))
        .alias("_stuttered"))
    fields = [F.col(c).cast("long").alias(name) for c, name in (
        ("_words", "n_words"), ("_latin", "n_latin_words"), ("_word_chars", "word_chars"), ("_symbols", "n_symbols"),
        ("_repeated", "n_repeat_words"), ("_stops", "n_stop_words"), ("_stuttered", "n_stuttered"))]
    fields += [F.col("_lines")[c].cast("long").alias(c) for c in ("n_lines", "n_dup_lines")]
    # Never false, but known only at run time: without it the optimiser copies the measures into
    # every later filter and measures the text again for each mention.
    once = F.monotonically_increasing_id() >= 0
    return counted.withColumn("measures", F.when(once, F.struct(*fields))).select(*docs.columns, "measures")


def broken_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a row of ``measure`` breaks, in the table's order. A ratio over
    nothing breaks no rule."""
    checks = []
    for rule in rules:
        over, under = (F.col(f"measures.{part.strip()}") for part in rule.measure.split("/"))
        value = F.when(under > 0, over / under)
        bad = F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        applies = F.col("measures.n_words") >= rule.from_words
        checks.append(F.when(applies & bad, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 10,
          most_repeated: float = 0.2) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``broken`` (rule names) and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than ``most_repeated`` of
    their words in repeated passages; ``kept`` is true for the others that break no rule. Null and
    empty texts fail. All columns of ``docs`` are kept and no row is added or lost.
    """
    m = F.col("measures")
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 100 * most_repeated * m["n_words"])
    judged = measure(docs).select("*", failed.alias("base_failed"), broken_rules(rules).alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
