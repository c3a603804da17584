"""Rule-based quality filter: a short-circuit cascade of text rules.

Each rule's cost (seconds) and selectivity (share rejected) are measured on a
sample, and the rules are ordered by rejection per cost, so that most bad
documents leave at a cheap rule. The order changes the time a run takes, never
its verdicts: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import SPACES, WORD, let, read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

Rule = Callable[[Column], Column]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``window`` words which occurs at
    least twice in the text (the first occurrence counts too)."""

    def covered(grams: Column) -> Column:
        # Equal windows become neighbours when sorted by hash; each start then
        # covers the words up to the next repeated start.
        ranked = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        same = lambda s, i, x: F.coalesce(F.get(s, i)["g"] == x["g"], F.lit(False))
        repeated = let(ranked, lambda s: F.filter(
            s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda a, x: a + x))

    # Shifted copies side by side are hashed row by row. The last rows hold
    # fewer words, each another number, so they equal no other.
    shifted = [words, *(F.slice(words, k + 1, F.size(words)) for k in range(1, window))]
    grams = F.transform(F.arrays_zip(*shifted), lambda row: F.xxhash64(row))
    return F.when(F.size(words) < window, 0).otherwise(let(grams, lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g))))


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words as a struct."""
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
        duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(w).cast("bigint").alias("n_repeat_words")))


def _share_above(part: str, share: float) -> Rule:
    """Rejects a text of which more than ``share`` of the characters match."""
    return lambda text: F.regexp_count(text, F.lit(part)) > share * F.length(text)


# Rules by name; each is true for a text that it rejects. ``few_words`` and
# ``repeated_windows`` are the base rules that every cascade should hold.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda text: F.regexp_count(text, F.lit(WORD)) < 10,
    "repeated_windows": lambda text: let(words_of(text), lambda w: (
        100 * repeated_window_words(w) > 20 * F.size(w))),
}
FURTHER_RULES: dict[str, Rule] = {
    "symbols": _share_above(SYMBOLS, 0.035),
    "capitals": _share_above(r"\p{Lu}", 0.5),
    "exclamations": _share_above("!", 0.08),
    "duplicate_lines": lambda text: duplicate_lines(text) > 0.3 * F.regexp_count(text, F.lit(f"[^{SPACES}][^\\n]*")),
    "long_words": lambda text: let(F.length(text) - 26 * F.regexp_count(text, F.lit(WORD)), lambda above: (
        (above > 0) & (above > F.regexp_count(text, F.lit(UNSPACED))))),
}


def order_rules(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = 2000,
                seed: int = 0) -> list[tuple[str, float, float]]:
    """(name, share rejected, seconds) of every rule, best rejection per cost
    first, measured on about ``sample_rows`` rows spread over the table. The
    share is of the documents that the rules before it leave, and the seconds
    are those above a run without any rule."""
    total = docs.count()
    if total == 0:
        return [(name, 0.0, 0.0) for name in rules]
    sample = docs.select("text").sample(min(1.0, sample_rows / total), seed=seed).persist()
    flags = [F.coalesce(rule(F.col("text")), F.lit(False)) for rule in rules.values()]
    verdicts = sample.groupBy(F.array(*flags).alias("rejected")).count().collect()

    def seconds(flag: Column) -> float:
        times = []
        for _ in range(2):
            began = time.perf_counter()
            sample.agg(F.count_if(flag)).first()
            times.append(time.perf_counter() - began)
        return min(times)

    idle = seconds(F.col("text").isNull())
    cost = [max(seconds(flag) - idle, 1e-3) for flag in flags]
    sample.unpersist()
    names, ordered, left = list(rules), [], set(range(len(rules)))
    while left:
        n = max(1, sum(v["count"] for v in verdicts))
        share = {k: sum(v["count"] for v in verdicts if v["rejected"][k]) / n for k in left}
        best = max(sorted(left), key=lambda k: (share[k] / cost[k], -cost[k]))
        ordered.append((names[best], share[best], cost[best]))
        verdicts = [v for v in verdicts if not v["rejected"][best]]
        left.remove(best)
    return ordered


def cascade(text: Column, rules: dict[str, Rule], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the text, else NULL.
    Rules after the first rejection are not computed."""
    verdict = F.when(F.lit(False), F.lit(""))
    for name in order:
        verdict = verdict.when(rules[name](text), F.lit(name))
    return verdict


def filter_by_rules(docs: DataFrame, rules: dict[str, Rule] | None = None,
                    sample_rows: int = 2000) -> DataFrame:
    """The documents that no rule rejects, with their columns. A missing text
    counts as empty, so ``few_words`` rejects it."""
    rules = rules or {**BASE_RULES, **FURTHER_RULES}
    order = [name for name, _, _ in order_rules(docs, rules, sample_rows)]
    return docs.filter(cascade(F.coalesce("text", F.lit("")), rules, order).isNull())


def judge_documents(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Statistics and verdict of every document of (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept; one row per input row, repeated rows
    included. A missing or empty text has zeros and fails. Other columns are
    ignored; an empty table gives no rows.
    """
    order = [name for name, _, _ in order_rules(docs, FURTHER_RULES, sample_rows)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", text_statistics(F.col("text")).alias("s"))
    failed = (F.col("s.n_words") < 10) | (100 * F.col("s.n_repeat_words") > 20 * F.col("s.n_words"))
    return rows.select("doc_id", "s.*", failed.alias("base_failed"), F.when(failed, False).otherwise(
        cascade(F.col("text"), FURTHER_RULES, order).isNull()).alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdicts of all documents of a data folder."""
    return judge_documents(read_table(spark, data_dir, "documents"))
