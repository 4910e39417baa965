"""A ledger of quality rules: measure each document once, decide as often as needed.

Every rule is evaluated in one pass and leaves a bit in ``failed``; the measurements stay beside it.
A policy is a set of rules, so another version of a policy, or the effect of leaving a rule out, is a
matter of bit operations on the ledger and needs no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import kept_names

_WHITE = " \t\n\v\f\r"

#: Name and SQL condition of each rule; its position is its bit.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Versions of the filter: the rules that reject a document.
POLICIES = {"base": ("too_short", "repeated_words"), "full": tuple(RULES)}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger: ``keep`` columns, the measurements, and ``failed`` with a bit for each failed rule.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` counts the words
    inside three-word windows that stand in the text more than once; windows are compared by
    64-bit hashes.  Null and empty texts have zeros
    everywhere and fail ``too_short``.  Each row is measured by itself.  Kept columns named like a
    measurement get ``_input`` appended.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text")).toDF(*names, "text")
    words = rows.selectExpr(
        *names,
        f"filter(split(text, '[{_WHITE}]+'), w -> w != '') AS words",
        "length(regexp_replace(text, '[^#*$%&|<>]+', '')) AS n_symbols",
        f"filter(split(text, '\\n'), l -> btrim(l, '{_WHITE}') != '') AS lines")
    # Sorted by hash, equal windows stand together.
    windows = words.selectExpr(
        *names, "n_symbols", "size(lines) AS n_lines", "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        "size(words) AS n_words", "length(array_join(words, '')) AS word_chars",
        """CASE WHEN size(words) > 3 THEN sort_array(transform(sequence(0, size(words) - 3), i ->
             struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS code, i AS place)))
           ELSE array() END AS windows""")
    counted = [m for m in MEASURES if m != "n_repeat_words"]
    again = windows.selectExpr(
        *names, *counted,
        """sort_array(transform(filter(windows, (x, i) ->
             x.code = get(windows, i - 1).code OR x.code = get(windows, i + 1).code),
           x -> x.place)) AS starts""")
    measured = again.selectExpr(
        *names, *[f"CAST({m} AS LONG) AS {m}" for m in counted],
        """aggregate(transform(starts, (x, i) -> coalesce(least(3L, x - get(starts, i - 1)), 3L)), 0L, (a, x) -> a + x)
           AS n_repeat_words""")
    bits = " + ".join(f"CASE WHEN {rule} THEN {1 << bit}L ELSE 0L END" for bit, rule in enumerate(RULES.values()))
    # Unpacked from an array, so that a filter on the ledger uses its values instead of repeating the work.
    row = ", ".join(f"'{m}', {m}" for m in MEASURES)
    ledger = measured.selectExpr(*names, f"inline(array(named_struct({row}, 'failed', {bits})))")
    return ledger.toDF(*kept_names(keep, (*MEASURES, "failed")), *MEASURES, "failed")


def passes(rules: tuple[str, ...]):
    """Whether a row of the ledger fails none of the rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, rules: tuple[str, ...] = POLICIES["full"]) -> DataFrame:
    """For each rule of a policy: how many rows fail it, and how many only this rule rejects.

    Rows are first counted for each combination of failed rules, of which there are few.
    """
    mask = policy_mask(rules)
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    sums = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(policy_mask((r,)))) != 0,
                                                                     F.col("n"))), F.lit(0)).alias("n_failed"),
                     F.coalesce(F.sum(F.when(F.col("failed") == policy_mask((r,)), F.col("n"))), F.lit(0)).alias("n_alone"))
            for r in rules]
    return combinations.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def filter_documents(docs: DataFrame, text: str = "text", rules: tuple[str, ...] = POLICIES["full"]) -> DataFrame:
    """The rows of ``docs`` that fail none of the rules, with their columns unchanged."""
    names = [f"d{i}" for i in range(len(docs.columns))]
    ledger = measure(docs.toDF(*names), names[docs.columns.index(text)], tuple(names))
    return ledger.where(passes(rules)).select(*names).toDF(*docs.columns)
