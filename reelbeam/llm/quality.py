"""Quality rules as a ledger: measure once, store failure bits, apply policies later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbeam.llm.text import words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measures() -> dict[str, Column]:
    """Simple measurements over the prepared columns ``_text`` and ``_words``, with the lines
    and hashed three-word windows that the others need."""
    count = F.size("_words")
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": count.cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "_lines": lines,
        "_windows": F.when(
            count >= 3,
            F.zip_with(
                F.zip_with(F.slice("_words", 1, count - 2), F.slice("_words", 2, count - 2), lambda a, b: F.xxhash64(a, b)),
                F.slice("_words", 3, count - 2),
                lambda ab, c: F.xxhash64(ab, c),
            ),
        ),
    }


def _placed(windows: Column) -> Column:
    """The window hashes sorted with their positions; null where every window is unique."""
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_words(placed: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    n = F.size(placed)
    # A pair of equal neighbours marks both of their positions.
    pairs = F.zip_with(
        F.slice(placed, 1, n - 1),
        F.slice(placed, 2, n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct(
            (acc["words"] + F.least(F.lit(3), i - acc["last"])).cast("bigint").alias("words"), i.alias("last")
        ),
        lambda acc: acc["words"],
    )
    return F.when(placed.isNotNull(), covered).otherwise(F.lit(0).cast("bigint"))


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` is a SQL condition over the measurements."""

    name: str
    fails: str


#: The position of a rule is its bit; new rules go to the end, so stored ledgers stay readable.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > word_chars"),
    Rule("repeated_lines", "5 * n_dup_lines > n_words"),
    Rule("broken_words", "word_chars < 2 * n_words"),
    Rule("unbroken_text", "word_chars > 200 * n_words"),
)

#: Policies by version: the rules that reject a document.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("too_short", "repetitive"),
    "v1": ("too_short", "repetitive", "symbol_heavy", "repeated_lines", "broken_words", "unbroken_text"),
}


def quality_ledger(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the five measurements and ``failed_rules``, one bit per rule.

    Null and empty texts have no words: all measurements are 0. Input columns of the same
    names are replaced; repeated rows are measured alike; an empty table stays empty. Write
    the ledger before filtering by it, or Spark measures once for each use in the filter.

    Words in repeated three-word windows are counted inside the row, without comparing all
    windows: their hashes are sorted with their positions, equal neighbours mark repeated
    windows, and each marked position adds the words that the one before doesn't cover.
    """
    others = [c for c in docs.columns if c not in {*MEASURES, "failed_rules"}]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.struct(*others).alias("_others"), text.alias("_text"), words(F.col(text_col)).alias("_words"))
    measured = split.select("_others", *[c.alias(name) for name, c in _measures().items()])
    counted = measured.withColumns(
        {
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_placed": _placed(F.col("_windows")),
        }
    ).withColumn("n_repeat_words", _repeated_words(F.col("_placed")))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint") for k, rule in enumerate(rules)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return counted.select("_others.*", *MEASURES, mask.alias("failed_rules"))


def policy_mask(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy)


def rejected(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))) != F.lit(0)


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    Rows are first counted by failure mask (at most one per combination of rules), so the
    texts are never measured again.
    """
    mask = policy_mask(policy, rules)
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    names = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name], rules)).alias("bit")) for name in policy])
    return (
        masks.select("_m", "_n", F.explode(names).alias("_r"))
        .groupBy(F.col("_r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("_m").bitwiseAND(F.col("_r.bit")) != 0, F.col("_n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("_m") == F.col("_r.bit"), F.col("_n"))), F.lit(0)).alias("rejected_by_it_alone"),
        )
    )
