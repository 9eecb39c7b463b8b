"""Catalogue identifier lookups: tag flattening, ISBN checks and duplicates.

The checklist match is a prefix join (stored tag text starts with the
cleaned ISBN).  A bare ``startswith`` join condition would be planned as a
nested loop.  Instead both sides meet in ranges of the catalogue's order: all text
with the same first characters, few enough in number that only the rest is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import IDENTIFIER_TAGS, ISBN_TAG
from circlens.functions.text import clean_isbn, isbn_lead
from circlens.sources.sheets import read_isbn_list
from circlens.sources.sinks import write_ordered
from circlens.sources.tables import Tables

#: Leading characters that make up one range.  At most a thousand 13-digit ISBNs share that many, and whole ISBNs have no fewer.
RANGE_CHARS = 10


def catalog_tags(bibs: DataFrame) -> DataFrame:
    """One row per catalogue tag element, with its title's ``bid``."""
    return bibs.select("bid", F.explode("tags").alias("t")).select("bid", "t.tagid", "t.tagnumber", "t.worddata")


CATALOG_TAGS_SQL = """
WITH t AS (SELECT bid, unnest(tags) AS tag FROM bibs)
SELECT bid, struct_extract(tag, 'tagid') AS tagid, struct_extract(tag, 'tagnumber') AS tagnumber,
  struct_extract(tag, 'worddata') AS worddata FROM t
"""


def checklist_probes(isbn_checklist: DataFrame) -> DataFrame:
    """Cleaned ISBN per list row; NULL stays NULL."""
    return isbn_checklist.select("row_no", clean_isbn(F.col("isbn")).alias("probe"))


def _usable(probes: DataFrame, probe_col: str) -> DataFrame:
    return probes.filter(F.length(probe_col) > 0)


def _in_ranges(tags: DataFrame, probes: DataFrame, probe_col: str, text_col: str) -> DataFrame:
    """``tags`` with ``_range``, the range in which a probe would look for them, and ``_rest``, what follows it.

    A list of whole ISBNs needs each tag once.  Entries shorter than a range are ranges of their own, so each
    of their lengths adds a row for a tag.  The lengths are one small array, which Spark computes first as a scalar subquery.
    """
    lengths = _usable(probes, probe_col).select(F.collect_set(F.least(F.length(probe_col), F.lit(RANGE_CHARS)))).scalar()
    keyed = tags.withColumns({"_lead": isbn_lead(F.col(text_col)), "_lengths": lengths})
    ranges = F.transform(F.filter("_lengths", lambda n: n <= F.length("_lead")), lambda n: F.substr("_lead", F.lit(1), n))
    rest = F.when(F.length("_range") == RANGE_CHARS, F.substr("_lead", F.lit(RANGE_CHARS + 1))).otherwise(F.lit(""))
    return keyed.withColumn("_range", F.explode(ranges)).withColumn("_rest", rest).drop("_lead", "_lengths")


def _found(probes: DataFrame, ranged: DataFrame, probe_col: str) -> DataFrame:
    """Each usable probe with the rows of its range that go on as it does."""
    usable = _usable(probes, probe_col)
    probe = usable[probe_col]
    same_range = F.substr(probe, F.lit(1), F.lit(RANGE_CHARS)) == ranged["_range"]
    goes_on = ranged["_rest"].startswith(F.substr(probe, F.lit(RANGE_CHARS + 1)))
    return usable.join(ranged, same_range & goes_on).drop("_range", "_rest")


def prefix_matches(probes: DataFrame, tags: DataFrame, probe_col: str = "probe", text_col: str = "worddata") -> DataFrame:
    """Pairs with ``text startswith probe``, for probes over the ISBN alphabet.  Empty probes match nothing."""
    return _found(probes, _in_ranges(tags, probes, probe_col, text_col), probe_col)


def identifier_tags(bibs: DataFrame) -> DataFrame:
    """``(bid, worddata)`` of every ISBN, UPC and publisher-number tag."""
    return catalog_tags(bibs).filter(F.col("tagnumber").isin(*IDENTIFIER_TAGS)).select("bid", "worddata")


def isbn_tag_matches(isbn_checklist: DataFrame, bibs: DataFrame) -> DataFrame:
    """Every (list row, title) pair where an identifier tag starts with the cleaned ISBN."""
    matched = prefix_matches(checklist_probes(isbn_checklist), identifier_tags(bibs))
    return matched.select("row_no", "bid").distinct()


ISBN_TAG_MATCHES_SQL = """
WITH p AS (SELECT row_no, regexp_replace(upper(isbn), '[^0-9X]', '', 'g') AS probe FROM isbn_checklist),
t AS (SELECT bid, unnest(tags) AS tag FROM bibs),
i AS (SELECT bid, struct_extract(tag, 'worddata') AS worddata FROM t
      WHERE struct_extract(tag, 'tagnumber') IN ('020', '024', '028'))
SELECT DISTINCT p.row_no, i.bid FROM p JOIN i ON starts_with(i.worddata, p.probe)
WHERE p.probe IS NOT NULL AND p.probe <> ''
"""


def isbn_check(isbn_checklist: DataFrame, bibs: DataFrame) -> DataFrame:
    """One row per list row: the cleaned ISBN and the lowest matching title, if any."""
    probes = checklist_probes(isbn_checklist)
    # The lowest title of each text is found before the join, so a short probe doesn't pair with all that match it.
    lowest = (_in_ranges(identifier_tags(bibs), probes, "probe", "worddata")
              .groupBy("_range", "_rest").agg(F.min("bid").alias("bid")))
    first = _found(probes.select("probe").distinct(), lowest, "probe").groupBy("probe").agg(F.min("bid").alias("bid"))
    return probes.join(first, "probe", "left").select(
        "row_no", F.col("probe").alias("isbn"), "bid",
        F.when(F.col("bid").isNotNull(), F.concat(F.lit("BID "), F.col("bid").cast("string"))).otherwise(F.lit("")).alias("result"),
    )


ISBN_CHECK_SQL = f"""
WITH m AS ({ISBN_TAG_MATCHES_SQL}),
f AS (SELECT row_no, MIN(bid) AS bid FROM m GROUP BY row_no)
SELECT c.row_no, regexp_replace(upper(c.isbn), '[^0-9X]', '', 'g') AS isbn, f.bid,
  CASE WHEN f.bid IS NOT NULL THEN 'BID ' || CAST(f.bid AS VARCHAR) ELSE '' END AS result
FROM isbn_checklist c LEFT JOIN f ON c.row_no = f.row_no
"""


def duplicate_isbn_titles(bibs: DataFrame) -> DataFrame:
    """Cleaned ISBNs found on two or more titles, with those titles."""
    keys = (
        catalog_tags(bibs)
        .filter(F.col("tagnumber") == F.lit(ISBN_TAG))
        .select(clean_isbn(F.col("worddata")).alias("isbn"), "bid")
        .filter(F.col("isbn").isNotNull() & (F.col("isbn") != ""))
        .distinct()
    )
    return (
        keys.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.array_sort(F.collect_list("bid")).alias("bids"))
        .filter(F.col("n_titles") >= 2)
    )


DUPLICATE_ISBN_TITLES_SQL = """
WITH t AS (SELECT bid, unnest(tags) AS tag FROM bibs),
k AS (SELECT DISTINCT regexp_replace(upper(struct_extract(tag, 'worddata')), '[^0-9X]', '', 'g') AS isbn, bid
      FROM t WHERE struct_extract(tag, 'tagnumber') = '020')
SELECT isbn, COUNT(*) AS n_titles, list(bid ORDER BY bid) AS bids FROM k
WHERE isbn IS NOT NULL AND isbn <> '' GROUP BY isbn HAVING COUNT(*) >= 2
"""

# ------------------------------------------------------------- loaders ---


def catalog_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``catalog_tags`` over the extracts in ``data_dir``, with default parameters."""
    return catalog_tags(Tables(spark, data_dir).bibs)


def isbn_tag_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``isbn_tag_matches`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return isbn_tag_matches(t.isbn_checklist, t.bibs)


def isbn_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``isbn_check`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return isbn_check(t.isbn_checklist, t.bibs)


def duplicate_isbn_titles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``duplicate_isbn_titles`` over the extracts in ``data_dir``, with default parameters."""
    return duplicate_isbn_titles(Tables(spark, data_dir).bibs)


def run_isbn_check(spark: SparkSession, data_dir: str, out_path: str, run_date, list_path: str | None = None) -> None:
    """Write the check next to the list, in list order, stamped with the run date.

    ``list_path`` is a text file with one ISBN a line; without it the list comes from ``data_dir``.
    """
    t = Tables(spark, data_dir)
    checklist = t.isbn_checklist if list_path is None else read_isbn_list(spark, list_path)
    write_ordered(isbn_check(checklist, t.bibs), out_path, ["row_no"], run_date)
