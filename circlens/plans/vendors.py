"""Acquisitions money: order-line amounts, vendor totals and the budget ledger.

Money stays ``DECIMAL`` end to end; totals are ``DECIMAL(18,2)``.  Vendor
accounts roll up into budget families by an ordered prefix rule, and the
ledger is updated by a left join: matched rows take the new totals,
unmatched rows keep theirs, and new families are never inserted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import DEFAULT_AS_OF, DEFAULT_FUND_PREFIX, ENCUMBERED_STATUSES, ORDER_AGE_BUCKETS, ORDER_AGE_OLDEST
from circlens.functions.codes import vendor_family
from circlens.functions.time import date_lit, ts_lit, whole_days
from circlens.operators.dimensions import CodeTables
from circlens.schemas import TOTAL
from circlens.sources.sheets import read_ledger
from circlens.sources.sinks import write_version
from circlens.sources.tables import Tables


def _total(col: Column) -> Column:
    return col.cast(TOTAL)


def order_line_amounts(order_lines: DataFrame) -> DataFrame:
    """Outstanding copies, list total and cost total per order line."""
    return order_lines.select(
        "lineid", "bid",
        (F.col("copycount") - F.col("unitsreceivedcount")).alias("outstanding"),
        _total(F.col("price") * F.col("copycount")).alias("list_total"),
        _total(F.col("cost") * F.col("copycount")).alias("cost_total"),
    )


ORDER_LINE_AMOUNTS_SQL = """
SELECT lineid, bid, copycount - unitsreceivedcount AS outstanding,
  CAST(price * copycount AS DECIMAL(18,2)) AS list_total, CAST(cost * copycount AS DECIMAL(18,2)) AS cost_total
FROM order_lines
"""


def vendor_totals(order_lines: DataFrame, codes: CodeTables, fund_prefix: str = DEFAULT_FUND_PREFIX) -> DataFrame:
    """Encumbered (open) and spent money per registered vendor code for one fund year.

    One pass over the order lines computes both totals; the vendor check is a
    semi-join against the registered codes.
    """
    lines = order_lines.filter(F.col("fund").startswith(fund_prefix)).join(codes.vendors(), "vendorcode", "left_semi")
    status = F.col("status")
    open_line = status.isin(*ENCUMBERED_STATUSES)
    spent_line = status.isNotNull() & ~open_line
    return (
        lines.groupBy("vendorcode")
        .agg(
            F.sum(F.when(open_line, F.col("price") * F.col("copycount"))).alias("encumbered"),
            F.sum(F.when(spent_line, F.col("cost") * F.col("copycount"))).alias("spent"),
            F.count(status).alias("_with_status"),
        )
        .filter(F.col("_with_status") > 0)
        .select("vendorcode", _total(F.col("encumbered")).alias("encumbered"), _total(F.col("spent")).alias("spent"))
    )


VENDOR_TOTALS_SQL = """
WITH l AS (SELECT o.* FROM order_lines o
           WHERE starts_with(o.fund, '2024')
             AND o.vendorcode IN (SELECT code FROM codes WHERE kind = 'vendor' AND code IS NOT NULL))
SELECT vendorcode,
  CAST(SUM(CASE WHEN status IN ('O', 'N') THEN price * copycount END) AS DECIMAL(18,2)) AS encumbered,
  CAST(SUM(CASE WHEN status IS NOT NULL AND status NOT IN ('O', 'N') THEN cost * copycount END) AS DECIMAL(18,2)) AS spent
FROM l GROUP BY vendorcode HAVING COUNT(status) > 0
"""


def vendor_family_totals(totals: DataFrame) -> DataFrame:
    """Vendor totals regrouped into budget families; NULL totals count as 0."""
    zero = F.lit(0).cast(TOTAL)
    return totals.groupBy(vendor_family(F.col("vendorcode")).alias("family")).agg(
        _total(F.sum(F.coalesce(F.col("encumbered"), zero))).alias("encumbered"),
        _total(F.sum(F.coalesce(F.col("spent"), zero))).alias("spent"),
    )


FAMILY_SQL = "CASE WHEN starts_with({c}, 'BT') THEN 'BT' WHEN starts_with({c}, 'MID') THEN 'MID' " \
             "WHEN starts_with({c}, 'THP') THEN 'GAL' ELSE {c} END"

VENDOR_FAMILY_TOTALS_SQL = f"""
WITH t AS ({VENDOR_TOTALS_SQL})
SELECT {FAMILY_SQL.format(c='vendorcode')} AS family,
  CAST(SUM(COALESCE(encumbered, 0)) AS DECIMAL(18,2)) AS encumbered,
  CAST(SUM(COALESCE(spent, 0)) AS DECIMAL(18,2)) AS spent
FROM t GROUP BY 1
"""


def ledger_balance_column(spent: Column) -> Column:
    """Budget columns minus spent, blanks as 0; encumbrance is not subtracted."""
    zero = F.lit(0).cast(TOTAL)
    budget = sum((F.coalesce(F.col(f"budget{i}"), zero) for i in (2, 3, 4)), F.coalesce(F.col("budget1"), zero))
    return _total(budget - F.coalesce(spent, zero))


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Remaining budget per ledger row."""
    return ledger.select("vendorcode", ledger_balance_column(F.col("spent")).alias("balance"))


LEDGER_BALANCE_SQL = """
SELECT vendorcode, CAST(COALESCE(budget1, 0) + COALESCE(budget2, 0) + COALESCE(budget3, 0) + COALESCE(budget4, 0)
  - COALESCE(spent, 0) AS DECIMAL(18,2)) AS balance
FROM budget_ledger
"""


def merge_ledger(ledger: DataFrame, family_totals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Update-only merge of family totals into the ledger, with a recomputed balance."""
    new = family_totals.select(
        F.col("family").alias("vendorcode"),
        F.col("spent").alias("new_spent"), F.col("encumbered").alias("new_encumbered"),
        F.lit(True).alias("matched"),
    )
    df = ledger.join(new, "vendorcode", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    spent = _total(F.when(matched, F.col("new_spent")).otherwise(F.col("spent")))
    encumbered = _total(F.when(matched, F.col("new_encumbered")).otherwise(F.col("encumbered")))
    return df.select(
        "vendorcode", "name", "budget1", "budget2", "budget3", "budget4",
        spent.alias("spent"), ledger_balance_column(spent).alias("balance"), encumbered.alias("encumbered"),
        date_lit(as_of).alias("updated_on"),
    )


def vendor_spending(order_lines: DataFrame, codes: CodeTables, ledger: DataFrame,
                    fund_prefix: str = DEFAULT_FUND_PREFIX, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The budget ledger with this fund year's spent and encumbered amounts merged in."""
    families = vendor_family_totals(vendor_totals(order_lines, codes, fund_prefix))
    return merge_ledger(ledger, families, as_of)


VENDOR_SPENDING_SQL = f"""
WITH f AS ({VENDOR_FAMILY_TOTALS_SQL}),
m AS (SELECT l.*, f.family IS NOT NULL AS matched, f.spent AS new_spent, f.encumbered AS new_encumbered
      FROM budget_ledger l LEFT JOIN f ON l.vendorcode = f.family),
s AS (SELECT *, CAST(CASE WHEN matched THEN new_spent ELSE spent END AS DECIMAL(18,2)) AS spent2,
        CAST(CASE WHEN matched THEN new_encumbered ELSE encumbered END AS DECIMAL(18,2)) AS encumbered2 FROM m)
SELECT vendorcode, name, budget1, budget2, budget3, budget4, spent2 AS spent,
  CAST(COALESCE(budget1, 0) + COALESCE(budget2, 0) + COALESCE(budget3, 0) + COALESCE(budget4, 0)
       - COALESCE(spent2, 0) AS DECIMAL(18,2)) AS balance,
  encumbered2 AS encumbered, DATE '2024-07-01' AS updated_on
FROM s
"""


def open_orders_aging(order_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open order lines by vendor family and age since their last status change."""
    age = whole_days(F.col("statusdate"), ts_lit(as_of))
    bucket = None
    for upper, label in ORDER_AGE_BUCKETS:
        bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(ORDER_AGE_OLDEST))
    lines = order_lines.filter(F.col("status").isin(*ENCUMBERED_STATUSES))
    return lines.groupBy(vendor_family(F.col("vendorcode")).alias("family"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copycount") - F.col("unitsreceivedcount")).alias("outstanding"),
        _total(F.coalesce(F.sum(F.col("price") * F.col("copycount")), F.lit(0))).alias("list_total"),
    )


OPEN_ORDERS_AGING_SQL = f"""
WITH l AS (
  SELECT *, floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(statusdate)) / 86400000000.0) AS age
  FROM order_lines WHERE status IN ('O', 'N')
)
SELECT {FAMILY_SQL.format(c='vendorcode')} AS family,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
  COUNT(*) AS lines, CAST(SUM(copycount - unitsreceivedcount) AS BIGINT) AS outstanding,
  CAST(COALESCE(SUM(price * copycount), 0) AS DECIMAL(18,2)) AS list_total
FROM l GROUP BY 1, 2
"""

# ------------------------------------------------------------- loaders ---


def order_line_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_line_amounts`` over the extracts in ``data_dir``, with default parameters."""
    return order_line_amounts(Tables(spark, data_dir).order_lines)


def vendor_totals_query(spark: SparkSession, data_dir: str, fund_prefix: str = DEFAULT_FUND_PREFIX) -> DataFrame:
    """``vendor_totals`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return vendor_totals(t.order_lines, CodeTables(t.codes), fund_prefix)


def vendor_family_totals_query(spark: SparkSession, data_dir: str, fund_prefix: str = DEFAULT_FUND_PREFIX) -> DataFrame:
    """``vendor_family_totals`` over the extracts in ``data_dir``, with default parameters."""
    return vendor_family_totals(vendor_totals_query(spark, data_dir, fund_prefix))


def ledger_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ledger_balance`` over the extracts in ``data_dir``, with default parameters."""
    return ledger_balance(Tables(spark, data_dir).budget_ledger)


def vendor_spending_query(spark: SparkSession, data_dir: str, fund_prefix: str = DEFAULT_FUND_PREFIX,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``vendor_spending`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return vendor_spending(t.order_lines, CodeTables(t.codes), t.budget_ledger, fund_prefix, as_of)


def run_vendor_spending(spark: SparkSession, data_dir: str, ledger_history: str,
                        fund_prefix: str = DEFAULT_FUND_PREFIX, as_of: dt.datetime = DEFAULT_AS_OF,
                        sheet: str | None = None) -> int:
    """Write the merged ledger as a new version next to earlier ones; returns its number.

    The input ledger, a CSV ``sheet`` or else the extract's table, is only read; the result goes to ``ledger_history``.
    """
    t = Tables(spark, data_dir)
    given = t.budget_ledger if sheet is None else read_ledger(spark, sheet)
    ledger = vendor_spending(t.order_lines, CodeTables(t.codes), given, fund_prefix, as_of).orderBy("vendorcode")
    return write_version(ledger, ledger_history)


def open_orders_aging_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``open_orders_aging`` over the extracts in ``data_dir``, with default parameters."""
    return open_orders_aging(Tables(spark, data_dir).order_lines, as_of)
