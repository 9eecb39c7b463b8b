"""Getting copies to waiting patrons: what to fetch from the shelves today, and what to buy."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import ACTIVE_HOLD_CODE, HoldRules
from circlens.functions.codes import is_holdable
from circlens.operators.dimensions import CodeTables
from circlens.operators.places import with_places
from circlens.plans.holds import FORMAT_THRESHOLDS_SQL, HIGH_HOLDS_SQL, HOLDABLE_SQL_PREDICATE, format_thresholds, high_holds
from circlens.sources.storage import cut_lineage
from circlens.sources.tables import Tables

RULES = HoldRules()
ON_SHELF = "S"
DEFAULT_PRICE = decimal.Decimal("30.00")


def hold_pull_list(title_holds: DataFrame, copies: DataFrame, bibs: DataFrame, codes: CodeTables,
                   rules: HoldRules = RULES) -> DataFrame:
    """Which copy on which shelf fills which waiting hold; nobody is overtaken, and copies stay at their branch where possible.

    A title with n copies on the shelf serves its first n holds.  At each branch they meet the copies there, both in order;
    what is left on both sides then meets in the same orders, across branches.
    """
    shelf = copies.filter(is_holdable(F.col("media"), F.col("owningbranch"), F.col("status"), rules)
                          & (F.col("status") == F.lit(ON_SHELF))).select("item", "bid", "branch", "location", "cn")
    waiting = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)).select("holdid", "bid", "placed", "pickupbranch")
    stock = shelf.groupBy("bid").agg(F.count(F.lit(1)).alias("stock"))
    queue = [F.col("placed"), F.col("holdid")]
    served = with_places(waiting.join(stock, "bid"), ["bid"], queue).filter("place <= stock").drop("place", "stock")
    wanted = shelf.join(waiting.select("bid").distinct(), "bid", "left_semi")

    holds_here = with_places(served, ["bid", "pickupbranch"], queue).withColumnRenamed("bid", "hold_bid")
    copies_here = with_places(wanted, ["bid", "branch"], [F.col("item")]).withColumnRenamed("place", "copy_place")
    met = cut_lineage(holds_here.join(
        copies_here, (F.col("hold_bid") == F.col("bid")) & (F.col("pickupbranch") == F.col("branch"))
        & (F.col("place") == F.col("copy_place")), "full"))
    holds_left = with_places(met.filter("item is null").select("holdid", F.col("hold_bid").alias("bid"), "placed", "pickupbranch"),
                             ["bid"], queue)
    copies_left = with_places(met.filter("holdid is null").select(*shelf.columns), ["bid"], [F.col("item")])
    columns = ["holdid", "bid", "item", "branch", "location", "cn", "pickupbranch"]
    pulled = met.filter("item is not null and holdid is not null").select(*columns).unionByName(
        holds_left.join(copies_left, ["bid", "place"]).select(*columns))
    return (
        pulled.join(bibs.select("bid", "title"), "bid", "left")
        .join(codes.locations(location_name="name"), "location", "left")
        .select("holdid", "bid", "title", "item", "branch", F.col("location_name").alias("location"),
                F.nullif("cn", F.lit("")).alias("call_number"), "pickupbranch")
    )


HOLD_PULL_LIST_SQL = f"""
WITH c AS (SELECT item, bid, branch, location, cn FROM copies WHERE {HOLDABLE_SQL_PREDICATE} AND status = 'S'),
n AS (SELECT bid, COUNT(*) AS stock FROM c GROUP BY bid),
q AS (SELECT holdid, bid, placed, pickupbranch, ROW_NUMBER() OVER (PARTITION BY bid ORDER BY placed, holdid) AS place
      FROM title_holds WHERE transcode = 'R*'),
s AS (SELECT q.*, ROW_NUMBER() OVER (PARTITION BY bid, pickupbranch ORDER BY placed, holdid) AS here
      FROM q JOIN n USING (bid) WHERE q.place <= n.stock),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bid, branch ORDER BY item) AS here FROM c),
m AS (SELECT s.holdid, k.item FROM s JOIN k ON s.bid = k.bid AND s.pickupbranch = k.branch AND s.here = k.here),
hl AS (SELECT holdid, bid, ROW_NUMBER() OVER (PARTITION BY bid ORDER BY placed, holdid) AS place
       FROM s WHERE holdid NOT IN (SELECT holdid FROM m)),
cl AS (SELECT item, bid, ROW_NUMBER() OVER (PARTITION BY bid ORDER BY item) AS place
       FROM c WHERE item NOT IN (SELECT item FROM m)),
p AS (SELECT * FROM m UNION ALL SELECT hl.holdid, cl.item FROM hl JOIN cl ON hl.bid = cl.bid AND hl.place = cl.place)
SELECT p.holdid, c.bid, b.title, p.item, c.branch, l.name AS location, NULLIF(c.cn, '') AS call_number, s.pickupbranch
FROM p JOIN c ON p.item = c.item JOIN s ON p.holdid = s.holdid LEFT JOIN bibs b ON c.bid = b.bid
LEFT JOIN (SELECT number, name FROM codes WHERE kind = 'location') l ON c.location = l.number
"""


def holds_purchase_plan(report: DataFrame, thresholds: DataFrame, copies: DataFrame, rules: HoldRules = RULES,
                        default_price: decimal.Decimal = DEFAULT_PRICE) -> DataFrame:
    """The extra copies that would bring high-holds titles down to their format's ratio, most urgent first, with what they cost so far.

    ``report`` is that of ``high_holds``, ``thresholds`` that of ``format_thresholds``.  Staff can cut the list at any budget.
    """
    prices = copies.groupBy("bid").agg(F.max("price").alias("price"))
    ratio = F.coalesce("min_ratio", F.lit(rules.gate_ratio))
    supply = F.greatest(F.col("items") + F.col("on_order"), F.lit(1))
    titles = (
        report.select("bid", "title", "holds", supply.alias("supply"))
        .join(thresholds.select("bid", "min_ratio"), "bid", "left").join(prices, "bid", "left")
        .withColumn("extra", (F.floor(F.col("holds") / ratio) - F.col("supply") + 1).cast("long")).filter("extra > 0")
    )
    lines = titles.withColumn("copy_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("extra")))).select(
        "bid", "title", "copy_no", (F.col("holds") / (F.col("supply") + F.col("copy_no") - 1)).alias("holds_per_copy"),
        F.coalesce("price", F.lit(default_price)).cast("decimal(12,2)").alias("price"))
    ranked = with_places(lines, [], [F.desc("holds_per_copy"), F.col("bid")], "rank", {"running_total": "price"})
    return ranked.select("rank", "bid", "title", "copy_no", "holds_per_copy", "price",
                         F.col("running_total").cast("decimal(18,2)").alias("running_total"))


HOLDS_PURCHASE_PLAN_SQL = f"""
WITH t AS (SELECT h.bid, h.title, h.holds, GREATEST(h.items + h.on_order, 1) AS supply, COALESCE(f.min_ratio, 4) AS min_ratio
           FROM ({HIGH_HOLDS_SQL}) h LEFT JOIN ({FORMAT_THRESHOLDS_SQL}) f ON h.bid = f.bid),
n AS (SELECT *, unnest(range(1, holds + 1)) AS copy_no FROM t),
l AS (SELECT *, CAST(holds AS DOUBLE) / (supply + copy_no - 1) AS holds_per_copy FROM n),
p AS (SELECT bid, MAX(price) AS price FROM copies GROUP BY bid)
SELECT ROW_NUMBER() OVER w AS rank, l.bid, l.title, l.copy_no, l.holds_per_copy,
  CAST(COALESCE(p.price, 30) AS DECIMAL(12, 2)) AS price, SUM(CAST(COALESCE(p.price, 30) AS DECIMAL(12, 2))) OVER w AS running_total
FROM l LEFT JOIN p ON l.bid = p.bid WHERE l.holds_per_copy >= l.min_ratio
WINDOW w AS (ORDER BY l.holds_per_copy DESC, l.bid)
"""


# ------------------------------------------------------------- loaders ---

def hold_pull_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hold_pull_list`` over the extracts in ``data_dir``."""
    t = Tables(spark, data_dir)
    return hold_pull_list(t.title_holds, t.copies, t.bibs, CodeTables(t.codes))


def holds_purchase_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``holds_purchase_plan`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    codes = CodeTables(t.codes)
    return holds_purchase_plan(high_holds(t.bibs, t.title_holds, t.copies, t.order_lines, codes), format_thresholds(t.bibs, codes), t.copies)
