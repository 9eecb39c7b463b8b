"""Collection maintenance: enriched copy lists, weeding filters and flags.

The weeding form's options become ``Column`` predicates composed with AND,
so the whole check is one plan with the filters pushed into the copy scan
where they touch stored columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens import config
from circlens.config import DEFAULT_AS_OF, WeedingFlagParams, WeedingParams
from circlens.functions.bands import availability, flag_category, turnover_band
from circlens.functions.text import blank_to_null, strip_ws
from circlens.functions.time import elapsed_days, ts_lit
from circlens.operators.dimensions import CodeTables
from circlens.operators.rows import Bound, code_list_filter, date_range_filter
from circlens.plans.circulation import latest_checkouts
from circlens.sources.tables import Tables

def publication_year(publishingdate: Column) -> Column:
    """Year from free-text publication data: exactly four ASCII digits after trimming."""
    text = strip_ws(publishingdate)
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("int"))


def publication_years(bibs: DataFrame) -> DataFrame:
    """Usable publication year and 1 January of it, per title."""
    year = publication_year(F.col("publishingdate"))
    return bibs.select("bid", year.alias("pub_year"), F.make_date(year, F.lit(1), F.lit(1)).alias("pub_date"))


PUB_YEAR_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[0-9]{{4}}$') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)

PUBLICATION_YEARS_SQL = f"""
WITH y AS (SELECT bid, {PUB_YEAR_SQL.format(c='publishingdate')} AS pub_year FROM bibs)
SELECT bid, pub_year, make_date(pub_year, 1, 1) AS pub_date FROM y
"""


def enrich_copies(copies: DataFrame, bibs: DataFrame, codes: CodeTables) -> DataFrame:
    """Copies with title, status name, branch codes, location and media names.

    A copy whose title or any code is unknown is dropped (inner joins).  The
    code lookups are small enough for Spark's planner to broadcast, so the
    copy side is not shuffled for them.
    """
    return (
        copies.select("item", "bid", "status", F.col("branch").alias("branchnum"), "owningbranch",
                      F.col("location").alias("locnum"), F.col("media").alias("mednum"))
        .join(bibs.select("bid", "title", "author"), "bid")
        .join(codes.statuses(), "status")
        .join(codes.branches("branchnum", branch="code"), "branchnum")
        .join(codes.branches("owningbranch", owning="code"), "owningbranch")
        .join(codes.locations("locnum", location="name"), "locnum")
        .join(codes.media("mednum", media="name"), "mednum")
        .select("item", "bid", "title", "author", "status", "status_name", "branch", "owning", "location", "media")
    )


ENRICH_COPIES_SQL = """
SELECT c.item, c.bid, b.title, b.author, c.status, s.name AS status_name, br.code AS branch, ow.code AS owning,
  l.name AS location, m.name AS media
FROM copies c JOIN bibs b ON c.bid = b.bid
JOIN (SELECT code, name FROM codes WHERE kind = 'status') s ON c.status = s.code
JOIN (SELECT number, code FROM codes WHERE kind = 'branch') br ON c.branch = br.number
JOIN (SELECT number, code FROM codes WHERE kind = 'branch') ow ON c.owningbranch = ow.number
JOIN (SELECT number, name FROM codes WHERE kind = 'location') l ON c.location = l.number
JOIN (SELECT number, name FROM codes WHERE kind = 'media') m ON c.media = m.number
"""


def copies_by_codes(copies: DataFrame, statuses: Sequence[str] | None = None, branches: Sequence[int] | None = None,
                    locations: Sequence[int] | None = None, media: Sequence[int] | None = None) -> DataFrame:
    """Copies matching the optional code lists (ANDed; empty means no filter)."""
    df = code_list_filter(copies, {"status": statuses, "branch": branches, "location": locations, "media": media})
    return df.select("item", "status", "branch", "location", "media")


COPIES_BY_CODES_SQL = "SELECT item, status, branch, location, media FROM copies"


def copies_by_dates(copies: DataFrame, creationdate: tuple[Bound, Bound] = (None, None),
                    statusdate: tuple[Bound, Bound] = (None, None),
                    editdate: tuple[Bound, Bound] = (None, None)) -> DataFrame:
    """Copies whose dates fall in optional half-open ranges."""
    df = date_range_filter(copies, {"creationdate": creationdate, "statusdate": statusdate, "editdate": editdate})
    return df.select("item", "creationdate", "statusdate", "editdate")


COPIES_BY_DATES_SQL = "SELECT item, creationdate, statusdate, editdate FROM copies"


def _ordinary_copies(copies: DataFrame, bibs: DataFrame, *title_cols: str) -> DataFrame:
    """Copies of titles with bibtype 0 and acqtype 0, with the title columns asked for."""
    ordinary = bibs.filter((F.col("bibtype") == 0) & (F.col("acqtype") == 0)).select(
        "bid", "publishingdate", *title_cols
    )
    return copies.join(ordinary, "bid")


def _ages(as_of: dt.datetime) -> dict[str, Column]:
    now = ts_lit(as_of)
    years_owned = elapsed_days(F.col("creationdate"), now) / 365.0
    return {
        "years_owned": years_owned,
        "months_idle": elapsed_days(F.col("statusdate"), now) / 30.0,
        "circ_per_year": F.when(years_owned != 0, F.col("cumulativehistory") / years_owned),
    }


def weeding_predicate(params: WeedingParams, as_of: dt.datetime) -> Column:
    """AND of the switched-on weeding tests; NULL values fail."""
    now = ts_lit(as_of)
    terms: list[Column] = []
    if params.pub_age is not None:
        pub_date = F.make_date(publication_year(F.col("publishingdate")), F.lit(1), F.lit(1))
        pub_years = elapsed_days(pub_date.cast("timestamp_ntz"), now) / 365.0
        terms.append((pub_years >= F.lit(params.pub_age)) & F.col("status").isin(*params.pub_age_statuses))
    if params.idle_months is not None:
        terms.append(F.col("months_idle") >= F.lit(params.idle_months))
    if params.owned_years is not None:
        terms.append(F.col("years_owned") >= F.lit(params.owned_years))
    if params.big_circ is not None:
        terms.append(F.col("cumulativehistory") >= F.lit(params.big_circ))
    if params.circ_rate is not None:
        terms.append(F.col("circ_per_year") >= F.lit(params.circ_rate))
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.coalesce(term, F.lit(False))
    return cond


def weeding_candidates(copies: DataFrame, bibs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       params: WeedingParams = WeedingParams()) -> DataFrame:
    """Copies of ordinary titles passing the switched-on weeding tests."""
    df = _ordinary_copies(copies, bibs).withColumns(_ages(as_of))
    return df.filter(weeding_predicate(params, as_of)).select(
        "item", "bid", "status", "years_owned", "months_idle", "circ_per_year"
    )


WEEDING_CANDIDATES_SQL = """
WITH c AS (
  SELECT c.item, c.bid, c.status,
    (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(c.creationdate)) / 86400000000.0 / 365.0 AS years_owned,
    (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(c.statusdate)) / 86400000000.0 / 30.0 AS months_idle,
    c.cumulativehistory
  FROM copies c JOIN bibs b ON c.bid = b.bid WHERE b.bibtype = 0 AND b.acqtype = 0
)
SELECT item, bid, status, years_owned, months_idle,
  CASE WHEN years_owned <> 0 THEN cumulativehistory / years_owned END AS circ_per_year
FROM c
"""


def weeding_flag(as_of: dt.datetime, params: WeedingFlagParams = WeedingFlagParams()) -> Column:
    """The advisory flag: first true rule in priority order, else NULL.

    Expects ``last`` (last checkout else status date), ``owned`` (years),
    ``pub`` (publication year with fallback) and ``status_name`` columns.
    """
    idle_start = ts_lit(as_of - dt.timedelta(days=params.idle_months / 12 * 365))
    last, owned, circs = F.col("last"), F.col("owned"), F.col("cumulativehistory")
    created_before = F.col("creationdate") < idle_start
    rate = F.try_divide(circs, owned)
    rules = [
        (circs > F.lit(params.big_circ), config.FLAG_HEAVY),
        (rate > F.lit(params.circ_rate), config.FLAG_CONSTANT),
        (F.lower(F.col("status_name")).contains("checked out")
         & (F.lit(as_of.year) - F.col("pub") > F.lit(params.pub_age)), config.FLAG_OLD_OUT),
        ((last >= idle_start) & (owned > F.lit(params.owned_years)), config.FLAG_LONG_OWNED),
        ((last < idle_start) | (last.isNull() & created_before & (circs >= 1)), config.FLAG_IDLE),
        (last.isNull() & created_before & (circs < 1), config.FLAG_NEVER),
    ]
    expr = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _flag_inputs(copies: DataFrame, bibs: DataFrame, txlog: DataFrame, codes: CodeTables,
                 as_of: dt.datetime, *title_cols: str) -> DataFrame:
    """Ordinary copies with status name, last activity, age and publication year.

    The last checkout is aggregated from the log alone and joined once, so
    the copies are read a single time.
    """
    base = _ordinary_copies(copies, bibs, *title_cols)
    last = latest_checkouts(txlog)
    pub = publication_year(F.col("publishingdate"))
    return (
        base.join(last, "item", "left")
        .join(codes.statuses(), "status", "left")
        .withColumns({
            "last": F.coalesce(F.col("last_checkout"), F.col("statusdate")),
            "owned": elapsed_days(F.col("creationdate"), ts_lit(as_of)) / 365.0,
            "pub": F.coalesce(pub, F.lit(as_of.year - 10)),
        })
    )


def weeding_flags(copies: DataFrame, bibs: DataFrame, txlog: DataFrame, codes: CodeTables,
                  as_of: dt.datetime = DEFAULT_AS_OF, params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """One advisory weeding flag (or NULL) per copy of an ordinary title."""
    df = _flag_inputs(copies, bibs, txlog, codes, as_of)
    return df.select("item", weeding_flag(as_of, params).alias("flag"))


WEEDING_FLAGS_SQL = f"""
WITH l AS (SELECT item, MAX(systemtimestamp) AS last_checkout FROM txlog
           WHERE transactiontype = 'CH' AND item IS NOT NULL GROUP BY item),
s AS (SELECT code, name FROM codes WHERE kind = 'status'),
c AS (
  SELECT c.item, c.cumulativehistory, c.creationdate, s.name AS status_name,
    COALESCE(l.last_checkout, c.statusdate) AS last,
    (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(c.creationdate)) / 86400000000.0 / 365.0 AS owned,
    COALESCE({PUB_YEAR_SQL.format(c='b.publishingdate')}, 2014) AS pub
  FROM copies c JOIN bibs b ON c.bid = b.bid LEFT JOIN l ON c.item = l.item LEFT JOIN s ON c.status = s.code
  WHERE b.bibtype = 0 AND b.acqtype = 0
)
SELECT item, CASE
  WHEN COALESCE(cumulativehistory > 100, FALSE) THEN 'Heavily circulated'
  WHEN COALESCE(CASE WHEN owned <> 0 THEN cumulativehistory / owned END > 15, FALSE) THEN 'Constantly circulating'
  WHEN COALESCE(contains(lower(status_name), 'checked out') AND 2024 - pub > 10, FALSE) THEN 'Old and checked out'
  WHEN COALESCE(last >= TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1095 DAY AND owned > 10, FALSE) THEN 'Long owned, still active'
  WHEN COALESCE(last < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1095 DAY
       OR (last IS NULL AND creationdate < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1095 DAY AND cumulativehistory >= 1), FALSE)
       THEN 'No recent activity'
  WHEN COALESCE(last IS NULL AND creationdate < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 1095 DAY AND cumulativehistory < 1, FALSE)
       THEN 'Never circulated'
  END AS flag
FROM c
"""


def weeding_flag_summary(copies: DataFrame, bibs: DataFrame, txlog: DataFrame, codes: CodeTables,
                         as_of: dt.datetime = DEFAULT_AS_OF,
                         params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """Copies per owning branch and advisory flag (NULL flag: nothing to flag)."""
    df = _flag_inputs(copies, bibs, txlog, codes, as_of)
    return df.groupBy("owningbranch", weeding_flag(as_of, params).alias("flag")).agg(F.count(F.lit(1)).alias("copies"))


WEEDING_FLAG_SUMMARY_SQL = f"""
WITH f AS ({WEEDING_FLAGS_SQL})
SELECT c.owningbranch, f.flag, COUNT(*) AS copies FROM f JOIN copies c ON f.item = c.item
GROUP BY c.owningbranch, f.flag
"""


def collection_check(copies: DataFrame, bibs: DataFrame, txlog: DataFrame, codes: CodeTables,
                     as_of: dt.datetime = DEFAULT_AS_OF,
                     dates: dict[str, tuple[Bound, Bound]] | None = None,
                     code_lists: dict[str, Sequence | None] | None = None,
                     weeding: WeedingParams = WeedingParams(),
                     flags: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """The weeding list: enriched copies of ordinary titles, optional filters, one flag each.

    ``dates`` maps creationdate/statusdate/editdate to half-open bounds;
    ``code_lists`` maps status/branch/location/media to allowed values.
    """
    filtered = date_range_filter(copies, dates or {})
    filtered = code_list_filter(filtered, code_lists or {})
    df = _flag_inputs(filtered, bibs, txlog, codes, as_of, "author", "title", "isbn", "upc").withColumns(_ages(as_of))
    df = df.filter(weeding_predicate(weeding, as_of))
    out = (
        df.join(codes.branches("branch", branch_code="code"), "branch")
        .join(codes.locations("location", location_name="name"), "location")
        .join(codes.media("media", media_code="code"), "media")
        .filter(F.col("status_name").isNotNull())
    )
    return out.select(
        "bid", "item", "author", "title", F.col("publishingdate").alias("pub_date"),
        F.col("cn").alias("call_number"), F.col("status_name").alias("status"), "price",
        F.col("branch_code").alias("branch"), F.col("location_name").alias("location"),
        F.col("media_code").alias("media"), F.col("circhistory").alias("current_circ"),
        F.col("cumulativehistory").alias("total_circ"), F.col("last").alias("last_circ"),
        F.coalesce(F.col("isbn"), F.col("upc")).alias("isbn"),
        F.col("creationdate").alias("created"), F.col("editdate").alias("edited"),
        "statusdate", F.col("inhousecirc").alias("in_house_use"),
        weeding_flag(as_of, flags).alias("flag"),
    ).withColumn("flag_category", flag_category(F.col("flag"), F.col("status")))


def weeding_pull_list(copies: DataFrame, bibs: DataFrame, txlog: DataFrame, codes: CodeTables,
                      as_of: dt.datetime = DEFAULT_AS_OF, params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """Copies to take off the shelves: those with a weeding flag, and whether they can be there at all.

    Copies at an unknown branch or location are listed too.
    """
    flagged = _flag_inputs(copies, bibs, txlog, codes, as_of, "title").withColumn("flag", weeding_flag(as_of, params))
    return (
        flagged.filter(F.col("flag").isNotNull())
        .withColumnsRenamed({"branch": "branchnum", "location": "locnum"})
        .join(codes.branches("branchnum", branch="code"), "branchnum", "left")
        .join(codes.locations("locnum", location="name"), "locnum", "left")
        .select("branch", "location", blank_to_null(F.col("cn")).alias("call_number"), "item", "title", "flag",
                availability(F.col("status_name")).alias("availability"))
    )


WEEDING_PULL_LIST_SQL = f"""
WITH f AS ({WEEDING_FLAGS_SQL})
SELECT br.code AS branch, l.name AS location, NULLIF(c.cn, '') AS call_number, c.item, b.title, f.flag,
  CASE WHEN regexp_matches(s.name, 'checked out|on hold', 'i') THEN 'checked out or on hold'
       WHEN regexp_matches(s.name, 'missing|lost|search|claims|billed|found', 'i') THEN 'missing' ELSE 'other' END AS availability
FROM f JOIN copies c ON f.item = c.item JOIN bibs b ON c.bid = b.bid
LEFT JOIN (SELECT number, code FROM codes WHERE kind = 'branch') br ON c.branch = br.number
LEFT JOIN (SELECT number, name FROM codes WHERE kind = 'location') l ON c.location = l.number
LEFT JOIN (SELECT code, name FROM codes WHERE kind = 'status') s ON c.status = s.code
WHERE f.flag IS NOT NULL
"""


def write_report(report: DataFrame, path: str, params: dict, as_of: dt.datetime) -> None:
    """Replace a report table, stamping each row with the run date and its parameters."""
    stamp = ", ".join(f"{k}={v}" for k, v in sorted(params.items()) if v not in (None, (), []))
    (
        report.withColumns({"run_date": F.lit(as_of.date().isoformat()).cast("date"),
                            "parameters": F.lit(stamp)})
        .write.mode("overwrite")
        .parquet(path)
    )


def location_turnover(copies: DataFrame, codes: CodeTables) -> DataFrame:
    """Copies, circulation and turnover band per shelving location."""
    per = (
        copies.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("circhistory").alias("circs"))
    )
    turnover = (F.col("circs") / F.col("copies")).cast("double")
    band = turnover_band(turnover)
    return per.join(codes.locations("location", name="name"), "location", "left").select(
        "location", "name", "copies", "circs", turnover.alias("turnover"), band.alias("band")
    )


LOCATION_TURNOVER_SQL = """
WITH p AS (SELECT location, COUNT(*) AS copies, SUM(circhistory) AS circs FROM copies
           WHERE location IS NOT NULL GROUP BY location)
SELECT p.location, l.name, p.copies, CAST(p.circs AS BIGINT) AS circs, CAST(p.circs AS DOUBLE) / p.copies AS turnover,
  CASE WHEN CAST(p.circs AS DOUBLE) / p.copies >= 1 THEN 'high'
       WHEN CAST(p.circs AS DOUBLE) / p.copies < 0.6 THEN 'low' ELSE 'normal' END AS band
FROM p LEFT JOIN (SELECT number, name FROM codes WHERE kind = 'location') l ON p.location = l.number
"""


def collection_status_summary(copies: DataFrame, codes: CodeTables) -> DataFrame:
    """Copies, lifetime circulation and placeholders per owning branch and status."""
    per = copies.groupBy("owningbranch", "status").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("cumulativehistory").alias("lifetime_circs"),
        F.count_if(F.col("item").startswith("B")).alias("placeholders"),
    )
    return per.join(codes.statuses(), "status", "left").select(
        "owningbranch", "status", "status_name", "copies", "lifetime_circs", "placeholders"
    )


COLLECTION_STATUS_SUMMARY_SQL = """
SELECT c.owningbranch, c.status, s.name AS status_name, COUNT(*) AS copies,
  CAST(SUM(c.cumulativehistory) AS BIGINT) AS lifetime_circs,
  COUNT(*) FILTER (WHERE starts_with(c.item, 'B')) AS placeholders
FROM copies c LEFT JOIN (SELECT code, name FROM codes WHERE kind = 'status') s ON c.status = s.code
GROUP BY c.owningbranch, c.status, s.name
"""

# ------------------------------------------------------------- loaders ---


def publication_years_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``publication_years`` over the extracts in ``data_dir``, with default parameters."""
    return publication_years(Tables(spark, data_dir).bibs)


def enrich_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``enrich_copies`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return enrich_copies(t.copies, t.bibs, CodeTables(t.codes))


def copies_by_codes_query(spark: SparkSession, data_dir: str, statuses=None, branches=None, locations=None,
                          media=None) -> DataFrame:
    """``copies_by_codes`` over the extracts in ``data_dir``, with default parameters."""
    return copies_by_codes(Tables(spark, data_dir).copies, statuses, branches, locations, media)


def copies_by_dates_query(spark: SparkSession, data_dir: str, creationdate=(None, None), statusdate=(None, None),
                          editdate=(None, None)) -> DataFrame:
    """``copies_by_dates`` over the extracts in ``data_dir``, with default parameters."""
    return copies_by_dates(Tables(spark, data_dir).copies, creationdate, statusdate, editdate)


def weeding_candidates_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             params: WeedingParams = WeedingParams()) -> DataFrame:
    """``weeding_candidates`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return weeding_candidates(t.copies, t.bibs, as_of, params)


def weeding_flags_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """``weeding_flags`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return weeding_flags(t.copies, t.bibs, t.txlog, CodeTables(t.codes), as_of, params)


def weeding_flag_summary_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """``weeding_flag_summary`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return weeding_flag_summary(t.copies, t.bibs, t.txlog, CodeTables(t.codes), as_of, params)


def weeding_pull_list_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            params: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """``weeding_pull_list`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return weeding_pull_list(t.copies, t.bibs, t.txlog, CodeTables(t.codes), as_of, params)


def collection_check_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           dates=None, code_lists=None, weeding: WeedingParams = WeedingParams(),
                           flags: WeedingFlagParams = WeedingFlagParams()) -> DataFrame:
    """``collection_check`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return collection_check(t.copies, t.bibs, t.txlog, CodeTables(t.codes), as_of, dates, code_lists, weeding, flags)


def location_turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location_turnover`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return location_turnover(t.copies, CodeTables(t.codes))


def collection_status_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``collection_status_summary`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return collection_status_summary(t.copies, CodeTables(t.codes))
