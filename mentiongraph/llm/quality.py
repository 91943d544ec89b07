"""Quality rules with cutoffs that labelled documents prove to be safe.

Fixed base rules reject very short and very repetitive texts. Three more rules
reject texts whose share of symbols, repeated lines or repeated phrases is over
a cutoff. The cutoffs are put in force one by one in a fixed order, and each
stratum (language) goes as far as labelled documents allow: an exact binomial
test must show that all cutoffs in force together reject at most ``RISK`` of the
good documents. All work is native SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.llm.texts import unused_name
from mentiongraph.sources.tables import IterationStore

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PHRASE = 5
RISK = 0.02  # with four languages, 217 good labelled documents of one can prove it
CONFIDENCE = 0.95
# From loose to strict. Steps go through all cutoffs of the first rule, then of
# the next. Symbols come first, as good texts have few of them.
CUTOFFS = [round(0.5 * 0.8**k, 6) for k in range(24)]
RULES = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_words"), "phrases": ("n_repeat_words", "n_words")}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not wherever it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a phrase that occurs twice or more."""

    def covered(starts: Column) -> Column:
        ahead = lambda i: F.coalesce(F.get(starts, i + 1) - F.get(starts, i), F.lit(PHRASE))
        steps = F.transform(starts, lambda _, i: F.least(ahead(i), F.lit(PHRASE)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, step: n + step)

    def repeated(seen: Column) -> Column:
        same = lambda p, i: (F.get(seen, i - 1)["h"] == p["h"]) | (F.get(seen, i + 1)["h"] == p["h"])
        return F.sort_array(F.transform(F.filter(seen, same), lambda p: p["i"]))

    phrases = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(PHRASE))),
    )

    def count_in(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        count = _let(placed, lambda seen: _let(repeated(seen), covered))
        # Most texts repeat no phrase and need no sorting.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(F.lit(0).cast("bigint"))

    count = _let(phrases, count_in)
    return F.when(F.size(words) > PHRASE, count).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """A struct of what the rules need to know about a text (null: no words)."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.translate(text, chars, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    words = F.filter(F.split(F.translate(text, WHITE, " " * len(WHITE)), " +"), lambda w: w != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("repeats")))
    dup_lines = _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))
    return _let(
        counts,
        lambda c: F.struct(
            c["n"].alias("n_words"),
            F.length(without(WHITE)).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(without(SYMBOLS))).cast("bigint").alias("n_symbols"),
            dup_lines.cast("bigint").alias("n_dup_lines"),
            c["repeats"].alias("n_repeat_words"),
            ((c["n"] < 10) | (100 * c["repeats"] > 20 * c["n"])).alias("base_failed"),
        ),
    )


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; else 1.

    Summed from k down. Terms more than 40 standard deviations below the mean
    are too small for a double and are left out.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, i: Column) -> Column:
        j = (k - i).cast("double")
        term = s["term"] * j / (n - j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    steps = F.when(terms > 0, F.sequence(F.lit(0).cast("bigint"), terms - 1)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, start, add, lambda s: s["total"])
    return F.when(k < n * p, F.exp(top) * total).otherwise(1.0)


def first_step(m: Column) -> Column:
    """The first step whose cutoff the measured text is over; null if there is none."""
    steps = []
    for at, (part, whole) in enumerate(RULES.values()):
        over = sum((m[part] > c * m[whole]).cast("int") for c in CUTOFFS)
        steps.append(F.when(over > 0, (at + 1) * len(CUTOFFS) - over))
    return F.least(*steps)


def fit_steps(measured: DataFrame, labels: DataFrame, column: str, stratum: str = "lang") -> DataFrame:
    """``stratum, last_step`` for the strata where some step is safe and of use.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    A step is tested only if all before it passed, so that only the number of
    strata needs a correction. Among the safe steps the one is taken that rejects
    most bad documents, less ten for each good one.
    """
    known = measured.where(~F.col(column)["base_failed"]).select(
        "doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), first_step(F.col(column)).alias("step")
    )
    counts = (
        known.join(labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct(), "doc_id")
        .groupBy("stratum", "step")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    # From here on: at most one row for each stratum and step.
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy(F.asc_nulls_last("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = counts.select(
        "stratum", "step", F.sum("good").over(whole).alias("n"), F.sum("good").over(so_far).alias("good"), F.sum("bad").over(so_far).alias("bad")
    )
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(0))))
    safe = binomial_tail(F.col("good"), F.col("n"), RISK) <= (1 - CONFIDENCE) / strata
    gain = F.col("bad") - 10 * F.col("good")
    return (
        rows.withColumn("safe", safe)
        .withColumn("safe", F.min("safe").over(so_far))
        .where(F.col("step").isNotNull() & F.col("safe") & (gain > 0))
        .groupBy("stratum")
        .agg(F.max_by("step", F.struct(gain, -F.col("step"))).alias("last_step"))
    )


def judge(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, str, str]:
    """Measure and judge every document.

    Returns the documents without text but with two more columns, and their
    names: the struct of :func:`measures`, and whether the document is kept. Repeated rows are
    judged alike; a null language is a stratum of its own; without labels only
    the base rules reject.
    """
    store = IterationStore(docs.sparkSession, "quality")
    column = unused_name(docs, "measures")
    measured = store.save(docs.withColumn(column, measures(F.col("text"))).drop("text"))
    last = unused_name(measured, "last_step")
    key = unused_name(measured, "stratum_key")
    table = store.save(fit_steps(measured, labels, column).select(F.col("stratum").alias(key), F.col("last_step").alias(last)))
    m = F.col(column)
    rejected = m["base_failed"] | F.coalesce(first_step(m) <= F.col(last), F.lit(False))
    kept = unused_name(measured, "kept")
    joined = measured.join(table, F.coalesce(measured["lang"], F.lit("")) == table[key], "left")
    return joined.withColumn(kept, ~rejected).drop(key, last), column, kept


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns.

    A verdict follows from text and language, so rejected texts are known by a
    digest, and no copy of the texts is stored.
    """
    content, lang = F.unhex(F.md5(F.coalesce("text", F.lit("")))), F.coalesce("lang", F.lit(""))
    judged, _, kept = judge(docs.select("doc_id", "text", "lang", content.alias("content")), labels)
    gone = judged.where(~F.col(kept)).select(F.col("content").alias("gone_content"), lang.alias("gone_lang")).distinct()
    keys = {unused_name(docs, c): c for c in gone.columns}
    gone = gone.select(*(F.col(c).alias(name) for name, c in keys.items()))
    here, there = keys
    return docs.join(gone, (content == F.col(here)) & (lang == F.col(there)), "left_anti")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` of every document."""
    judged, column, kept = judge(docs.select("doc_id", "text", "lang"), labels)
    return judged.select("doc_id", f"{column}.*", F.col(kept).alias("kept"))
