"""Quality rules as a bit ledger: every rule runs once, policies only combine bits.

``rule_ledger`` measures each document and stores one bit per failed rule.
Which documents go is decided later by a policy, a named and versioned set of
rules, so that policies can be changed, compared and ablated without reading a
text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "line_chars", "dup_line_chars"]

# Failure conditions over the measures; a rule's place is its bit and never changes.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "long_words": "word_chars > 25 * n_words",
    # By characters, as one short line said twice is a large share of the lines of a short text.
    "repeated_line_text": "100 * dup_line_chars > 30 * line_chars",
}

POLICIES = {
    "base-1": ["few_words", "repeated_phrases"],
    "web-1": ["few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals", "long_words"],
    "web-2": ["few_words", "repeated_phrases", "symbols", "repeated_line_text", "capitals", "long_words"],
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that the array holds more than once."""
    def covered(windows: Column) -> Column:
        def again(w: Column, i: Column) -> Column:
            return (F.coalesce(w["window"] == F.get(windows, i - 1)["window"], F.lit(False))
                    | F.coalesce(w["window"] == F.get(windows, i + 1)["window"], F.lit(False)))
        places = F.transform(F.filter(windows, again), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(F.sort_array(placed), covered)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) > 3, _bound(hashes, count)).otherwise(0)


def measured(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by a struct ``measures`` of counts over the whole text (all 0 for null)."""
    text = F.coalesce("text", F.lit(""))

    def by_word(words: Column) -> Column:
        return F.struct(F.size(words), F.char_length(F.array_join(words, "")), _repeated_words(words))

    def chars(lines: Column) -> Column:
        return F.char_length(F.array_join(lines, ""))

    def by_line(lines: Column) -> Column:
        return _bound(F.array_distinct(lines), lambda once: F.struct(
            F.size(lines), F.size(lines) - F.size(once), chars(lines), chars(lines) - chars(once)))

    words = _bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), by_word)
    lines = _bound(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)), by_line)
    counted = documents.withColumns({
        "_words": words, "_lines": lines, "_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "_capitals": F.regexp_count(text, F.lit("[A-Z]"))}).drop("text")
    values = {"n_words": "_words.col1", "word_chars": "_words.col2", "n_symbols": "_symbols",
              "n_dup_lines": "_lines.col2", "n_repeat_words": "_words.col3", "n_lines": "_lines.col1",
              "n_capitals": "_capitals", "line_chars": "_lines.col3", "dup_line_chars": "_lines.col4"}
    struct = F.struct(*[F.col(values[name]).cast("long").alias(name) for name in MEASURES])
    return counted.withColumn("measures", struct).drop("_words", "_lines", "_symbols", "_capitals")


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``measures`` and ``failed``, the bits of all failed rules.

    Other columns are ignored.  A null text counts as empty and so fails
    ``few_words``.  Repeated rows stay repeated.
    """
    names = {name: F.col(f"measures.{name}") for name in MEASURES}
    rows = measured(documents.select("doc_id", "text")).select("doc_id", "measures", *[
        c.alias(name) for name, c in names.items()])
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.select("doc_id", "measures", failed.cast("long").alias("failed"))


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def rejected_by(policy: str) -> Column:
    """True where the ledger's bits hold a failed rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that fail no other rule of it.

    Only the counts per bit pattern (at most 2 to the number of rules) leave the ledger.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    bits = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                               for i, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (patterns.select("*", bits.alias("r")).select("bits", "count", "r.*").groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_alone")))


def judged_documents(documents: DataFrame, policy: str = "web-2") -> DataFrame:
    """Measures and verdict per document: ``base_failed`` (policy base-1), ``kept`` and the ledger's bits."""
    return rule_ledger(documents).select(
        "doc_id", *[f"measures.{name}" for name in MEASURES[:5]], rejected_by("base-1").alias("base_failed"),
        (~rejected_by("base-1") & ~rejected_by(policy)).alias("kept"), "failed")


def accepted_documents(documents: DataFrame, policy: str = "web-2") -> DataFrame:
    """The documents that a policy keeps, with their columns unchanged."""
    # One pass: the measures ride along with the row instead of being joined back to it.
    rows = documents.select(F.struct(*documents.columns).alias("row"), "text")
    names = [F.col(f"measures.{name}").alias(name) for name in MEASURES]
    failed = [F.expr(rule) for name, rule in RULES.items() if name in {*POLICIES["base-1"], *POLICIES[policy]}]
    good = ~failed[0]
    for rule in failed[1:]:
        good &= ~rule
    return measured(rows).select("row", *names).filter(good).select("row.*")
