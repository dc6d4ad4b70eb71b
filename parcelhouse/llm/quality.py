"""Quality rules for documents and the hosts they come from.

A document fails on its own text when it has fewer than 20 words or when over
30 % of its words lie in eight-word windows that recur in it. Failures are summed
per host. A host with few documents says little about itself, so its failure
rate is shrunk towards a beta prior fitted to all hosts' rates, and a host
whose shrunk rate exceeds ``max_host_rate`` loses all its documents.

Words are runs of characters other than space, tab, newline, vertical tab, form feed
and carriage return. NULL and empty texts have no words and fail. Documents
without a host are judged on their own text alone. Repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.text import read_table
from parcelhouse.session import materialize

WINDOW_WORDS = 8
# Hosts that are broadcast at most; above that they are joined by a shuffle.
BROADCAST_HOSTS = 100_000
_WORD = r"[^\x20\x09-\x0D]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a loop."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words covered by the windows (hashes in text order) that occur twice or more."""

    def in_order(ordered: Column) -> Column:
        def repeats(at: Column, i: Column) -> Column:
            equal = [F.get(ordered, i + step)["hash"].eqNullSafe(at["hash"]) for step in (-1, 1)]
            return equal[0] | equal[1]

        return F.array_sort(F.transform(F.filter(ordered, repeats), lambda w: w["at"]))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.get(starts, i + 1) - at))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    hashed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _let(_let(hashed, in_order), total)


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of ``WINDOW_WORDS`` words found twice or more, the first included."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)))

    found = _let(
        _let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0),
    )
    return F.when(F.size(words) > WINDOW_WORDS, found).otherwise(0).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        F.regexp_extract_all(text, F.lit(_WORD + "+"), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def text_fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def host_rates(judged: DataFrame) -> DataFrame:
    """``(host, documents, failure_rate)`` from ``(host, base_failed)``, rates shrunk by an empirical beta prior."""
    hosts = materialize(
        judged.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("base_failed").alias("failed"))
    )
    rate = F.col("failed") / F.col("documents")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    # Moments of a beta distribution: its weight in documents is mean * (1 - mean) / variance - 1.
    weight = max(1.0, mean * (1 - mean) / spread - 1) if spread else 1.0
    shrunk = (F.col("failed") + weight * (mean or 0.0)) / (F.col("documents") + weight)
    return hosts.select("host", "documents", shrunk.alias("failure_rate"))


def judged_documents(measures: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Adds ``host_failure_rate`` and ``kept`` to a table with ``host`` and ``base_failed``."""
    hosts = materialize(host_rates(measures).select("host", F.col("failure_rate").alias("host_failure_rate")))
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    kept = ~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= max_host_rate)
    return measures.join(hosts, "host", "left").withColumn("kept", kept)


def passing_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_host_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    failed = _let(
        F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WORD + "+"), F.lit(0)),
        lambda words: text_fails(F.size(words), repeated_words(words)),
    )
    rates = host_rates(docs.select(F.col(host_col).alias("host"), failed.alias("base_failed")))
    rejected = materialize(rates.filter(F.col("failure_rate") > max_host_rate).select(F.col("host").alias(host_col)))
    passing, count = docs.filter(~failed), rejected.count()
    if not count:
        return passing
    return passing.join(F.broadcast(rejected) if count <= BROADCAST_HOSTS else rejected, host_col, "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every whole text of ``documents``, its ``source`` being the host."""
    docs = read_table(spark, folder, "documents")
    measured = docs.select("doc_id", F.col("source").alias("host"), text_measures(F.coalesce("text", F.lit(""))).alias("m"))
    measured = measured.select("doc_id", "host", "m.*")
    measured = materialize(measured.withColumn("base_failed", text_fails(F.col("n_words"), F.col("n_repeat_words"))))
    return judged_documents(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_failure_rate", "kept"
    )
