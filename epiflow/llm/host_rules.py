"""Quality rules over documents and over the hosts that they come from, in DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.tables import documents, saved

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50  # of words within three-word windows that occur twice
MOST_SYMBOLS_PERCENT = 10  # symbols per hundred words
MOST_DUPLICATE_LINES_PERCENT = 30
MOST_HOST_FAILURES = 0.5  # share of failing documents, after shrinking, at which a host's other documents go too

_SEPARATOR = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once: a lambda's argument isn't put in place of its uses."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text, first occurrences included.

    Windows are sorted by their words, so that equal ones become neighbours.
    """

    def windows(w: Column) -> Column:
        def window(word: Column, i: Column) -> Column:
            return F.struct(word.alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("place"))

        return F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), window))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))

    def repeated(found: Column) -> Column:
        twice = F.filter(found, lambda x, i: same(x, F.get(found, i - 1)) | same(x, F.get(found, i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["place"]))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return _let(_let(_let(words, windows), repeated), covered)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and counts over each whole text; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "source",
        F.filter(F.split(text, _SEPARATOR), lambda word: word != "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    )
    return counted.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.col("lines.all").cast("long").alias("n_lines"),
    )


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``(source, failure_rate)``: each host's share of failed documents, shrunk towards that of all hosts.

    The beta prior has the mean and variance of the hosts' true rates (the
    method of moments): the variance of the rates seen, less what chance adds to
    them, which is much for hosts with few documents. The prior counts as 1 to
    1,000 documents, the more the less hosts differ, so a host with few
    documents is judged mostly by what is usual.
    """
    hosts = judged.where("source is not null").groupBy("source")
    hosts = hosts.agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(
        F.avg(rate).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("n")).alias("chance"),
    )
    mean = F.col("mean")
    # Of n documents' rate, chance alone makes the variance mean * (1 - mean) / n.
    spread = F.greatest(F.col("variance") - mean * (1 - mean) * F.col("chance"), F.lit(1e-9))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), mean * (1 - mean) / spread - 1))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("source", shrunk.alias("failure_rate"))  # prior has one row


def host_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``base_failed``: too few words, or too many of them in repeated windows. A
    document also fails with many symbols or duplicate lines. It is ``kept`` if
    it fails nothing, and fewer than MOST_HOST_FAILURES of its host's documents
    do. Rows without a ``source`` are judged alone. Other columns are ignored.
    """
    counts = text_counts(docs)
    base = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    other = (F.col("n_symbols") * 100 > F.col("n_words") * MOST_SYMBOLS_PERCENT) | (
        F.col("n_dup_lines") * 100 > F.col("n_lines") * MOST_DUPLICATE_LINES_PERCENT
    )
    judged = saved(counts.withColumn("base_failed", base).withColumn("failed", base | other), "rule-counts")
    hosts = host_verdicts(judged)
    bad_host = F.coalesce(F.col("failure_rate") >= MOST_HOST_FAILURES, F.lit(False))
    return judged.join(hosts, "source", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("failed") & ~bad_host).alias("kept"),
        "failure_rate",
    )


def document_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    return host_rules(documents(spark, folder))
