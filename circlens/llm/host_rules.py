"""Quality rules for documents and for the hosts they come from.

Each document is measured and checked by simple rules.  A host that breaks a
rule often is probably bad in ways that the rules don't see, so the failures are
counted for each host and its documents share the verdict.  A rate from few
documents says little; it is shrunk towards what is usual among hosts with a beta
prior, whose two parameters come from the mean and variance of the hosts' rates.

Everything is a Spark SQL expression.  Repeated word windows are found by
sorting a text's windows as numbers, each a hash with the window's place in its
low bits, so equal windows become neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.storage import documents, written

LEAST_WORDS = 50
#: Most words in repeated windows, in percent.
MOST_REPEATED = 50
#: Most signs for 100 words.
MOST_SYMBOLS = 10
#: Most repeated lines, in percent of all lines with a word.
MOST_DUPLICATE_LINES = 30
WINDOW = 3
#: A host is dropped if its shrunken rate of failures of one rule is above this.
MOST_FAILURES = 0.5
#: Documents that a host's prior counts for at most.
MOST_STRENGTH = 1e6
RULES = ("too_short", "repetitive", "symbols", "duplicate_lines")
# ASCII white space: blank, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def _neighbours(values: Column, pair) -> Column:
    """``pair`` of each element and the next one."""
    return F.zip_with(F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0))),
                      F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))), pair)


def measures(docs: DataFrame) -> DataFrame:
    """Measures of each row of ``docs`` (doc_id, source, text); a missing text has no words.

    n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``), n_lines (lines
    with a word), n_dup_lines (those equal to an earlier one), and n_repeat_words (words in windows of three
    that occur twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text")).select(
        "doc_id", "source",
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split("text", SPACE), lambda word: word != "").alias("words"))
    # The place of a window takes as many low bits as the number of words needs.
    hashed = split.select(
        "doc_id", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.length(F.bin(F.size("words"))).alias("bits"))
    place = F.expr("shiftleft(1L, bits) - 1")
    windows = F.expr(
        f"transform(slice(hashes, 1, greatest(size(hashes) - {WINDOW - 1}, 0)), (first, i) -> "
        f"shiftleft(xxhash64(first, {', '.join(f'hashes[i + {k}]' for k in range(1, WINDOW))}), bits) | i)")
    ordered = hashed.withColumn("windows", F.sort_array(windows)).drop("hashes")
    repeated = _neighbours(F.col("windows"), lambda a, b: F.when(
        a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(place)) == 0, F.array(a.bitwiseAND(place), b.bitwiseAND(place))))
    places = ordered.withColumn("places", F.sort_array(F.array_distinct(F.flatten(
        F.filter(repeated, lambda pair: pair.isNotNull()))))).drop("windows", "bits")
    # Windows cover WINDOW words each, fewer where the next one begins inside.
    covered = F.aggregate(_neighbours(F.col("places"), lambda a, b: F.least(b - a, F.lit(WINDOW).cast("long"))),
                          F.lit(WINDOW).cast("long"), lambda total, words: total + words)
    return places.withColumn("n_repeat_words", F.when(F.size("places") > 0, covered).otherwise(F.lit(0).cast("long"))).drop("places")


def rule_failures() -> dict[str, Column]:
    """For each rule, whether a measured document breaks it."""
    return {
        "too_short": F.col("n_words") < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines"),
    }


def host_verdicts(measured: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """For each source: its documents, a shrunken failure rate for each rule, and host_kept.

    Documents without a source are one host of their own.
    """
    hosts = measured.groupBy("source").agg(F.count("*").alias("n"), *[
        F.sum(failed.cast("long")).alias(rule) for rule, failed in rule_failures().items()])
    # Moments of the hosts' rates give the prior: two numbers for each rule.
    moments = hosts.agg(*[value for rule in RULES for value in (
        F.avg(F.col(rule) / F.col("n")).alias(f"{rule}_mean"),
        F.var_pop(F.col(rule) / F.col("n")).alias(f"{rule}_variance"))]).first()
    for rule in RULES:
        mean, variance = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_variance"] or 0.0
        # The prior counts as much as this many documents: at least one, and many if all hosts are alike.
        strength = min(max(mean * (1 - mean) / variance - 1, 1.0), MOST_STRENGTH) if variance else MOST_STRENGTH
        hosts = hosts.withColumn(f"{rule}_rate", (F.col(rule) + mean * strength) / (F.col("n") + strength))
    rates = [F.col(f"{rule}_rate") for rule in RULES]
    return hosts.select("source", "n", *rates, (F.greatest(*rates) <= most_failures).alias("host_kept"))


def judge(docs: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """Measures and verdicts for each row of ``docs`` (doc_id, source, text).

    base_failed says that a document is too short or repeats itself; it isn't
    kept, nor is any document of a host that isn't.  host_rate is the host's
    highest shrunken failure rate.
    """
    measured = written(measures(docs), "measures")
    hosts = host_verdicts(measured, most_failures)
    hosts = hosts.select(F.col("source").alias("host"), F.greatest(*[f"{rule}_rate" for rule in RULES]).alias("host_rate"),
                         "host_kept")
    failed = rule_failures()
    base_failed = failed["too_short"] | failed["repetitive"]
    return (measured.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & F.col("host_kept")).alias("kept"), "host_rate"))


def host_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of all documents, with their own and their hosts' verdicts."""
    return judge(documents(spark, data_dir))
