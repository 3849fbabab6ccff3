"""Quality rules for documents: text statistics and a decision list learned from labels.

The list is learned by sequential covering. One rule at a time is grown as a
conjunction of thresholds on the statistics until it covers only bad documents,
pruned on rows held back from growing, and kept if it is precise there; the rows
it covers are set aside and the next rule is learned on the rest. The rules
become one ordered ``CASE`` expression. Statistics, rules and verdicts are
built-in Spark expressions, so scoring a corpus is a single pass without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Most labelled documents that a decision list is learned from.
SAMPLE_ROWS = 20_000
MIN_WORDS = 50

#: What rules may test, each from the columns of :func:`with_statistics`.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "repeated_words_share": "n_repeat_words / n_words",
}


@dataclass(frozen=True)
class Rule:
    """Documents that meet every condition (feature, ``>`` or ``<=``, threshold) are bad."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(table.values()))), dtype=bool)
        for name, side, threshold in self.conditions:
            hit &= table[name] > threshold if side == ">" else table[name] <= threshold
        return hit

    def column(self) -> Column:
        test = F.lit(True)
        for name, side, threshold in self.conditions:
            value = F.expr(FEATURES[name])
            test = test & (value > threshold if side == ">" else value <= threshold)
        return test


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text`` to ``docs``, over each whole text.

    ``n_words`` (runs of characters other than white space), ``word_chars``
    (their code points), ``n_symbols``, ``n_marks`` (sentence marks),
    ``n_capitals``, ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words inside three-word runs that occur twice
    or more). A null or blank text has zeros throughout.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    cut = docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))).withColumn("_lines", lines)
    word = lambda i: F.element_at("_words", i)
    runs = F.transform(F.sequence(F.lit(1), F.size("_words") - 2), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    cut = cut.withColumn("_runs", F.when(F.size("_words") >= 3, runs).otherwise(F.array().cast("array<bigint>")))
    # Runs that repeat are neighbours once sorted; most texts have none and skip the sort.
    placed = F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    cut = cut.withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    run = lambda i: F.get("_placed", i)["run"]
    repeated = F.filter("_placed", lambda x, i: (run(i - 1) == x["run"]) | (run(i + 1) == x["run"]))
    cut = cut.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    fresh = F.transform("_starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - x, F.lit(3))))
    count = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_marks": F.regexp_count(text, F.lit("[.!?]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, x: total + x), F.lit(0)),
    }
    # A generated row keeps later filters above it, so the statistics are worked out once.
    counts = F.struct(*(v.cast("long").alias(k) for k, v in count.items()))
    return cut.select(*(cut[c] for c in docs.columns), F.inline(F.array(counts)))


def base_failed() -> Column:
    """Too short, or more than half of the words are repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Features and ``quality`` of at most ``sample_rows`` labelled documents that pass the base rule."""
    chosen = (
        labels.where("quality is not null")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return with_statistics(texts).where(~base_failed()).selectExpr("quality", *(f"{v} as {k}" for k, v in FEATURES.items()))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Add the threshold of the highest information gain until only bad rows are covered."""
    rule, hit = Rule(()), np.ones(len(bad), dtype=bool)
    while len(rule.conditions) < most and (hit & ~bad).any():
        p0, n0 = (hit & bad).sum(), hit.sum()
        best = (0.0, None, None)
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[hit], np.linspace(0, 1, 65))):
                for side in (">", "<="):
                    covered = hit & (values > threshold if side == ">" else values <= threshold)
                    p, n = (covered & bad).sum(), covered.sum()
                    if p and (gain := p * (np.log2(p / n) - np.log2(p0 / n0))) > best[0] + 1e-9:
                        best = (gain, (name, side, float(f"{threshold:.4g}")), covered)
        if best[1] is None:
            break
        rule = Rule((*rule.conditions, best[1]))
        hit = rule.covers(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = rule.covers(table)
    return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())


def learn_rules(rows: list, precision: float = 0.97, most: int = 12) -> list[Rule]:
    """Ordered rules for bad documents (``quality`` 0) from labelled statistics.

    A rule stays only if at least ``precision`` of the held-back rows that it
    covers are bad. Too few or one-sided labels give no rules.
    """
    if not rows:
        return []
    bad = np.array([r["quality"] == 0 for r in rows])
    table = {k: np.array([r[k] for r in rows], dtype=float) for k in FEATURES}
    held = np.random.default_rng(0).random(len(rows)) < 1 / 3
    left, rules = np.ones(len(rows), dtype=bool), []
    while len(rules) < most and (left & ~held & bad).sum() >= 5:
        part = lambda chosen: ({k: v[chosen] for k, v in table.items()}, bad[chosen])
        rule = _grow(*part(left & ~held))
        shorter = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_worth(r, *part(left & held)), -len(r.conditions)))
        hit = rule.covers(table) & left
        if (hit & bad & held).sum() < precision * (hit & held).sum() or not (hit & held).any():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add statistics, ``base_failed``, ``rule`` (the first that covers the row, from 1) and ``kept``."""
    rule = F.lit(None).cast("int")
    for k, r in reversed(list(enumerate(rules, 1))):
        rule = F.when(r.column(), F.lit(k)).otherwise(rule)
    judged = with_statistics(docs).withColumn("base_failed", base_failed())
    return judged.withColumn("rule", F.when(~F.col("base_failed"), rule)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Learn rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) and judge every document.

    Returns a row per row of ``docs``: ``doc_id``, the statistics, ``base_failed``,
    ``rule`` and ``kept``. Null and blank texts fail the base rule. Other columns
    of ``docs`` are ignored. Without usable labels the base rule alone decides.
    """
    rules = learn_rules(labelled_statistics(docs, labels, sample_rows).collect())
    return judge(docs.select("doc_id", "text"), rules).drop("text")


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    rules = learn_rules(labelled_statistics(docs, labels, sample_rows).collect())
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "text")
    return judge(whole, rules).where("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document in the documents table."""
    return apply_quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
