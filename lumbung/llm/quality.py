"""Quality rules kept as a ledger of bits, from which filter policies are applied.

Every text is measured once. Each rule is a condition on the measurements and owns one bit; the
ledger holds the measurements and the bits of the failed rules. A policy is a named set of rules,
so a new version of a filter, or a filter without one of its rules, is a bit operation on the
ledger and never reads the texts again.

Null texts count as empty. Repeated rows are measured each on their own.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.batches import with_text_results

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_shouted long, n_lines long"
)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"

# Rules by bit position; a rule's place never changes, new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 40 * n_words",
    "shouting": "2 * n_shouted > n_words",
}

# The rules each version of the filter applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words"),
    "3": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "shouting"),
}
CURRENT = "3"


def repeated_words(words: list) -> int:
    """Words that lie in a run of three words found twice or more in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    total = covered = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measure(texts: list) -> dict:
    """The measurements of each text."""
    out: dict[str, list] = {c.split()[0]: [] for c in MEASURES.split(", ")}
    for text in texts:
        text = text or ""
        words = text.encode("utf-8", "replace").split()
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, SPACES)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
        out["n_shouted"].append(text.count("!!"))
        out["n_lines"].append(len(lines))
    return out


def bits(*rules: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures``, the bits of the rules each text fails."""
    measured = with_text_results(docs, lambda: measure, MEASURES)
    failed = [F.when(F.expr(rule), F.lit(bits(name))).otherwise(0) for name, rule in RULES.items()]
    return measured.withColumn("failures", sum(failed, F.lit(0)).cast("long"))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row fails none of the rules of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(bits(*POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that only this rule rejects."""
    mask = bits(*POLICIES[policy])
    failures = F.col("failures").bitwiseAND(F.lit(mask))
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(failures.bitwiseAND(F.lit(bits(rule))) != 0).alias("failed"),
            F.count_if(failures == bits(rule)).alias("only_this_rule"),
        )
        for rule in POLICIES[policy]
    ]
    return rows.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the current policy."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return ledger(docs).withColumns({"base_failed": ~passes("base"), "kept": passes()})
