"""How document filters overlap, and what each costs, in every order that they could be applied in.

A filter's effect depends on the filters before it.  Documents are therefore counted
by which filters they fail, one bit each, which leaves at most 32 cells for
each language.  A recursive query then builds all orders: it extends a prefix by a filter that the
prefix lacks, carries the bits of the filters applied so far, and says for each cell what this step does to it.
The cells' counts turn that into documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.llm.storage import documents, written

LEAST_WORDS = 100
#: Fewest different words, in percent of all words.
LEAST_DISTINCT = 80
#: Most capital letters, in percent of all characters.
MOST_CAPITALS = 10
SIGNS = "[#$%&*|]"
# ASCII white space: blank, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """For each filter on a text alone, whether the text fails it."""
    words = F.array_remove(F.split(text, SPACE), "")
    n_words = F.size(words)
    return {
        "A": n_words < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text),
        "D": text.rlike(SIGNS),
    }


def _bits(failures: dict[str, Column]) -> Column:
    return sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for each row of ``docs`` (doc_id, text, lang), ``failed`` having a bit for each of A to E.

    A missing text is like an empty one, and a missing language is the part ``''``.  E fails if a row with a smaller doc_id
    has the same text.  So repeated rows don't fail because of each other, and neither do rows without an id.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    rows = written(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("content"),
                               _bits(failures).alias("failed")), "failed_filters")
    # Only texts that occur twice are joined back, by a digest instead of the text.
    first = (rows.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    copy = F.when(F.col("doc_id") > F.col("first_doc"), 1 << len(failures)).otherwise(0)
    return rows.join(first, "content", "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: n, and of these n_good and n_toxic by ``labels`` (doc_id, quality, toxic).

    A document is good or toxic if any of its labels says so.
    """
    known = (labels.filter("doc_id is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
             .filter("quality = 1 or toxic = 1"))
    return (failed_filters(docs).join(known, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("n_good"),
                 F.count_if(F.col("toxic") == 1).alias("n_toxic")))


#: What every step of every order does to documents that fail given filters, 32 rows a step.
STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT letter, shiftleft(1, place) AS bit FROM (SELECT posexplode(array('A', 'B', 'C', 'D', 'E')) AS (place, letter))
), steps (prefix, applied, step, letter, failed, kept, removed, redundant, only_this) AS (
  SELECT '', 0, 0, '', explode(sequence(0, 31)), true, false, false, false
  UNION ALL
  SELECT prefix || filters.letter, applied | bit, step + 1, filters.letter, failed, failed & (applied | bit) = 0,
    failed & applied = 0 AND failed & bit <> 0, failed & applied <> 0 AND failed & bit <> 0, failed = bit
  FROM steps JOIN filters ON applied & bit = 0
), orders AS (
  SELECT DISTINCT prefix AS filter_order FROM steps WHERE step = 5
)
SELECT filter_order, step, letter, failed, kept, removed, redundant, only_this
FROM steps JOIN orders ON prefix = left(filter_order, step) WHERE step > 0
"""


def filter_audit(cells: DataFrame) -> DataFrame:
    """What each step of each order does to the documents of each part, from the counts of ``failure_cells``.

    A row for each part, filter_order and step: documents kept after it, removed by it, redundant (failing its filter but
    gone already), unique_fails (failing no other filter), good_lost and toxic_lost (labelled documents among the removed)
    and shapley (removed by this filter, summed over all orders).  Without documents there are no rows.
    """

    def total(condition: str, of: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(of)).otherwise(0))

    steps = written(cells.sparkSession.sql(STEPS_SQL), "filter_steps")
    return (cells.join(steps, "failed").groupBy("part", "filter_order", "step", "letter")
            .agg(total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
                 total("only_this").alias("unique_fails"), total("removed", "n_good").alias("good_lost"),
                 total("removed", "n_toxic").alias("toxic_lost"))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
            .drop("letter"))


def filter_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over all documents, by language."""
    return filter_audit(failure_cells(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")))
