"""Rule-based quality filter as one short-circuit cascade of SQL expressions.

Every rule rejects a text on a measure such as its share of symbols or of
repeated lines.  The rules are timed on a bounded sample, which also tells how
many texts each one rejects; the cascade asks the rules with the most
rejections per second first and stops at the first rejection, so costly
measures are computed for few texts.  The order never changes a verdict.

Null texts count as empty; an empty text has no words and is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line ends."""
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice.

    Windows are sorted by hash, so equal ones are neighbours; the places of
    those with an equal neighbour are then counted without overlap.
    """
    def windows(hashes: Column) -> Column:
        keys = F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0))),
                           lambda _, i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]).alias("key"),
                                                 i.alias("at")))
        return let(F.sort_array(keys), lambda ordered: F.sort_array(F.array_compact(F.transform(
            ordered, lambda x, i: F.when(x["key"].eqNullSafe(F.get(ordered, i - 1)["key"])
                                         | x["key"].eqNullSafe(F.get(ordered, i + 1)["key"]), x["at"])))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    places = let(hashes, windows)
    return let(places, lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))),
        F.lit(0), lambda total, x: total + x)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != ""),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


class Measures(Mapping):
    """The measures of a text column by name, each an expression that is built when asked for."""

    def __init__(self, text: Column, words: Column | None = None):
        text = F.coalesce(text, F.lit(""))
        words = words_of(text) if words is None else words
        self.parts = {
            "n_words": lambda: F.size(words).cast("long"),
            "word_chars": lambda: F.length(F.translate(text, BLANKS, "")).cast("long"),
            "n_symbols": lambda: (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": lambda: duplicate_lines(text),
            "n_repeat_words": lambda: repeated_words(words),
        }

    def __getitem__(self, name: str) -> Column:
        return self.parts[name]()

    def __iter__(self):
        return iter(self.parts)

    def __len__(self) -> int:
        return len(self.parts)


@dataclass(frozen=True)
class Rule:
    """A named rejection; ``rejects`` builds it from the measures by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 4 * m["n_dup_lines"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 30 * m["n_words"])),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on at most ``sample_rows`` texts, best first."""
    sample, rated = docs.select("text").limit(sample_rows), []
    sample.agg(F.count("text")).collect()  # opens the files, so that the first rule is not charged for it
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(Measures(F.col("text"))))).first()[0]
        rated.append((rejected / (time.perf_counter() - began), rule))
    return tuple(rule for _, rule in sorted(rated, key=lambda x: -x[0]))


def passes(measures: Mapping[str, Column], rules: tuple[Rule, ...]) -> Column:
    """True unless a rule rejects; later rules are not evaluated after a rejection."""
    cascade = F.when(rules[0].rejects(measures), False)
    for rule in rules[1:]:
        cascade = cascade.when(rule.rejects(measures), False)
    return cascade.otherwise(True)


def keep_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects."""
    return docs.where(passes(Measures(F.col("text")), order_rules(docs, rules)))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's measures and verdict, for reports: nothing is left out after a rejection."""
    ordered = order_rules(docs, rules)
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    measures = Measures(F.col("text"), F.col("words"))
    measured = split.select("doc_id", *[measures[name].alias(name) for name in measures])
    columns = {name: F.col(name) for name in measures}
    base = RULES[0].rejects(columns) | RULES[1].rejects(columns)
    return measured.select("*", base.alias("base_failed"), (~base & passes(columns, ordered)).alias("kept"))
