"""Quality rules for documents and for the hosts they come from, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.staging import stored

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often the lambdas inside ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between spaces, tabs and line ends."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of five words that occur twice or more in the text.

    Runs are sorted by hash, so equal ones are neighbours; the starts of repeated runs, in order, give the words they cover.
    """

    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i"))))

    def repeats(r: Column) -> Column:
        same = F.filter(r, lambda x, k: F.coalesce(x["h"] == F.get(r, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(r, k + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    count = bind(hashes, lambda h: bind(runs(h), lambda r: bind(repeats(r), covered)))
    return F.when(F.size(words) >= WINDOW, count).otherwise(F.lit(0).cast("long"))


def document_measures(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text (null: no words)."""

    def measures(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
        dark = F.translate(t, " \t\n\x0b\x0c\r", "")
        return bind(
            words_of(t),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(dark).cast("long").alias("word_chars"),
                (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        )

    return bind(F.coalesce(text.cast("string"), F.lit("")), measures)


def host_verdicts(failures: DataFrame, host: str, failed: str, most: float = 0.5) -> DataFrame:
    """``(host, failure_rate, host_failed)`` for each host, its rate shrunk by a beta prior fitted to all hosts.

    The prior's mean is the mean rate of hosts and its weight follows from their variance (method of moments), so a host
    with few documents is judged mostly by what hosts are like. Null is a host of its own.
    """
    hosts = failures.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    mean, var, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    spread = (mean or 0.0) * (1 - (mean or 0.0))
    # the variance between hosts is what sampling does not explain
    between = max((var or 0.0) - spread * (noise or 0.0), spread * 0.001, 1e-9)
    weight = max(spread / between - 1, 1.0)
    shrunk = (F.col("bad") + F.lit((mean or 0.0) * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select(host, shrunk.alias("failure_rate"), (shrunk > most).alias("host_failed"))


def apply_host_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most: float = 0.5) -> DataFrame:
    """Measure every document, judge its host, and keep it if neither fails.

    A document fails (``base_failed``) with under ten words or with over 20 % of them in repeated runs. Returns ``key``,
    the measures, ``base_failed``, ``failure_rate`` of the host and ``kept``.
    """
    measured = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), document_measures(F.col(text)).alias("m")).select("key", "host", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(measured.withColumn("base_failed", failed), "host-rules")
    verdicts = host_verdicts(rows, "host", "base_failed", most).withColumnRenamed("host", "of")
    return rows.join(verdicts, F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"), "failure_rate",
    )
