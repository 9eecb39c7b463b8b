"""Hold demand against supply: the high-holds report and its parts.

A title is under pressure when its queue of active title-level holds is long
compared with its supply: holdable copies, copies still on order, and copies
received but not yet catalogued.  Every part is an aggregate keyed by ``bid``;
the report joins them on that key, so after one shuffle per input the joins
run on co-partitioned data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import ACTIVE_HOLD_CODE, DEFAULT_AS_OF, HoldRules
from circlens.functions.codes import format_min_ratio, is_holdable
from circlens.functions.time import elapsed_days, ts_lit, whole_days
from circlens.operators.dimensions import CodeTables
from circlens.sources.sinks import read_runs, read_snapshots, write_snapshot
from circlens.sources.tables import Tables

RULES = HoldRules()


def _holdable(rules: HoldRules) -> Column:
    return is_holdable(F.col("media"), F.col("owningbranch"), F.col("status"), rules)


def _on_order_line(rules: HoldRules) -> Column:
    return (
        F.col("status").isin(*rules.on_order_statuses)
        & F.col("fund").isNotNull()
        & (F.col("fund") != F.lit(rules.excluded_fund))
    )


def _received_line(rules: HoldRules) -> Column:
    return (
        F.col("status").isin(*rules.received_statuses)
        & F.col("destination").isNotNull()
        & ~F.col("destination").isin(*rules.excluded_destinations)
    )


def _placeholder_only(rules: HoldRules) -> Column:
    """Aggregate test: the title's one copy is a received order placeholder."""
    single = F.col("item").startswith("B") & F.col("status").isin(*rules.received_statuses)
    return (F.count(F.lit(1)) == 1) & F.bool_and(single)


def _gate_denominator(*parts: str) -> Column:
    g = sum((F.coalesce(F.col(p), F.lit(0)) for p in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0)))
    return F.when(g <= 0, F.lit(1)).otherwise(g)


# ---------------------------------------------------------------- demand ---

def active_holds_per_title(title_holds: DataFrame) -> DataFrame:
    """Active title-level holds per title, including titles missing from the catalogue."""
    return (
        title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE))
        .groupBy("bid")
        .agg(F.count(F.lit(1)).alias("holds"))
    )


ACTIVE_HOLDS_PER_TITLE_SQL = """
SELECT bid, COUNT(*) AS holds FROM title_holds WHERE transcode = 'R*' GROUP BY bid
"""


def orphan_title_holds(title_holds: DataFrame, bibs: DataFrame) -> DataFrame:
    """Active holds whose title is no longer in the catalogue."""
    active = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE))
    return active.join(bibs.select("bid"), "bid", "left_anti").select("holdid", "bid", "patronid", "placed")


ORPHAN_TITLE_HOLDS_SQL = """
SELECT h.holdid, h.bid, h.patronid, h.placed FROM title_holds h
WHERE h.transcode = 'R*' AND NOT EXISTS (SELECT 1 FROM bibs b WHERE b.bid = h.bid)
"""

# ---------------------------------------------------------------- supply ---

HOLDABLE_SQL_PREDICATE = """
media IS NOT NULL AND media NOT IN (42, 43)
AND owningbranch IS NOT NULL AND owningbranch NOT IN (2, 11)
AND (status IN ('C','CT','H','HT','I','IT','IH','S','ST') OR (status = 'SP' AND owningbranch <> 13))
"""


def holdable_copies(copies: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Copies that can fill a hold."""
    return copies.filter(_holdable(rules)).select("item", "bid", "status", "owningbranch")


HOLDABLE_COPIES_SQL = f"""
SELECT item, bid, status, owningbranch FROM copies WHERE {HOLDABLE_SQL_PREDICATE}
"""


def copies_on_order(order_lines: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Outstanding copies on order per title; may be negative when over-received."""
    return (
        order_lines.filter(_on_order_line(rules))
        .groupBy("bid")
        .agg(F.sum(F.col("copycount") - F.col("unitsreceivedcount")).alias("on_order"))
    )


ON_ORDER_SQL_PREDICATE = """
status IN ('N','O','O$','R','RC','RF','RG','RI','RN','RP') AND fund IS NOT NULL AND fund <> '2017ALL'
"""
RECEIVED_SQL_PREDICATE = """
status IN ('R','RF','RC') AND destination IS NOT NULL AND destination NOT IN ('NRS-RS','SRS-RS')
"""

COPIES_ON_ORDER_SQL = f"""
SELECT bid, CAST(SUM(copycount - unitsreceivedcount) AS BIGINT) AS on_order
FROM order_lines WHERE {ON_ORDER_SQL_PREDICATE} GROUP BY bid
"""


def newest_copy_per_title(copies: DataFrame) -> DataFrame:
    """Creation time of each title's newest copy, and its number of copies."""
    return copies.groupBy("bid").agg(
        F.max("creationdate").alias("newest"), F.count(F.lit(1)).alias("n_copies")
    )


NEWEST_COPY_PER_TITLE_SQL = """
SELECT bid, MAX(creationdate) AS newest, COUNT(*) AS n_copies FROM copies GROUP BY bid
"""


def received_not_catalogued(order_lines: DataFrame, copies: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Copies received after the title's newest copy was created, summed per title.

    Titles without a dated copy never match: the inner join and the strict
    comparison both drop them.
    """
    newest = copies.groupBy("bid").agg(F.max("creationdate").alias("newest"))
    lines = order_lines.filter(_received_line(rules)).select("bid", "copycount", "statusdate")
    return (
        lines.join(newest, "bid")
        .filter(F.col("statusdate") > F.col("newest"))
        .groupBy("bid")
        .agg(F.sum("copycount").alias("pending"))
    )


RECEIVED_NOT_CATALOGUED_SQL = f"""
WITH newest AS (SELECT bid, MAX(creationdate) AS newest FROM copies GROUP BY bid)
SELECT o.bid, CAST(SUM(o.copycount) AS BIGINT) AS pending
FROM order_lines o JOIN newest n ON o.bid = n.bid
WHERE {RECEIVED_SQL_PREDICATE.replace('status', 'o.status').replace('destination', 'o.destination')}
  AND o.statusdate > n.newest
GROUP BY o.bid
"""


def placeholder_pending(copies: DataFrame, order_lines: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Received units for titles whose only copy is still the order placeholder."""
    titles = copies.groupBy("bid").agg(_placeholder_only(rules).alias("only_placeholder")).filter("only_placeholder")
    lines = order_lines.filter(_received_line(rules)).groupBy("bid").agg(
        F.sum("unitsreceivedcount").alias("pending")
    )
    return lines.join(titles.select("bid"), "bid")


PLACEHOLDER_PENDING_SQL = f"""
WITH one AS (
  SELECT bid FROM copies GROUP BY bid
  HAVING COUNT(*) = 1 AND BOOL_AND(starts_with(item, 'B') AND status IN ('R','RC','RF'))
)
SELECT o.bid, CAST(SUM(o.unitsreceivedcount) AS BIGINT) AS pending
FROM order_lines o JOIN one ON o.bid = one.bid
WHERE {RECEIVED_SQL_PREDICATE.replace('status', 'o.status').replace('destination', 'o.destination')}
GROUP BY o.bid
"""


def stale_placeholders(copies: DataFrame, bibs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       days: int = 30, rules: HoldRules = RULES) -> DataFrame:
    """Order placeholders received but still not replaced after ``days``."""
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    stale = copies.filter(
        F.col("item").startswith("B")
        & F.col("status").isin(*rules.received_statuses)
        & (F.col("statusdate") < cutoff)
    )
    return stale.join(bibs.select("bid", "title"), "bid", "left").select(
        "item", "bid", "title", "status",
        whole_days(F.col("statusdate"), ts_lit(as_of)).alias("days_waiting"),
    )


STALE_PLACEHOLDERS_SQL = """
SELECT c.item, c.bid, b.title, c.status,
  CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(c.statusdate)) / 86400000000.0) AS BIGINT) AS days_waiting
FROM copies c LEFT JOIN bibs b ON c.bid = b.bid
WHERE starts_with(c.item, 'B') AND c.status IN ('R','RC','RF')
  AND c.statusdate < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 30 DAY
"""


def _copy_supply(copies: DataFrame, rules: HoldRules) -> DataFrame:
    """One pass over copies: holdable count and newest creation time per title."""
    return copies.groupBy("bid").agg(
        F.count_if(_holdable(rules)).alias("holdable"),
        F.max("creationdate").alias("newest"),
        F.count(F.lit(1)).alias("n_copies"),
        _placeholder_only(rules).alias("only_placeholder"),
    )


def _order_supply(order_lines: DataFrame, copy_supply: DataFrame, rules: HoldRules) -> DataFrame:
    """One pass over order lines: copies on order, received-after-newest and placeholder units."""
    lines = order_lines.filter(_on_order_line(rules) | _received_line(rules)).select(
        "bid", "status", "fund", "destination", "copycount", "unitsreceivedcount", "statusdate"
    )
    joined = lines.join(copy_supply.select("bid", "newest", "only_placeholder"), "bid", "left")
    received = _received_line(rules)
    return joined.groupBy("bid").agg(
        F.sum(F.when(_on_order_line(rules), F.col("copycount") - F.col("unitsreceivedcount"))).alias("on_order"),
        F.sum(F.when(received & (F.col("statusdate") > F.col("newest")), F.col("copycount"))).alias("pending"),
        F.sum(F.when(received & F.coalesce(F.col("only_placeholder"), F.lit(False)), F.col("unitsreceivedcount"))).alias(
            "placeholder_pending"
        ),
        F.max(F.when(received, F.coalesce(F.col("only_placeholder"), F.lit(False)))).alias("has_placeholder_line"),
    )


def title_supply_demand(bibs: DataFrame, title_holds: DataFrame, copies: DataFrame,
                        order_lines: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Per catalogue title: holds, holdable copies, on order, pending, and the gate ratio."""
    copy_supply = _copy_supply(copies, rules)
    order_supply = _order_supply(order_lines, copy_supply, rules)
    holds = active_holds_per_title(title_holds)
    df = (
        bibs.select("bid")
        .join(holds, "bid", "left")
        .join(copy_supply.select("bid", F.when(F.col("holdable") > 0, F.col("holdable")).alias("holdable")), "bid", "left")
        .join(order_supply.select("bid", "on_order", "pending"), "bid", "left")
    )
    g = _gate_denominator("holdable", "on_order", "pending")
    return df.select(
        "bid", "holds", "holdable", "on_order", "pending",
        (F.col("holds") / g).cast("double").alias("gate_ratio"),
    )


TITLE_SUPPLY_DEMAND_SQL = f"""
WITH h AS (SELECT bid, COUNT(*) AS holds FROM title_holds WHERE transcode = 'R*' GROUP BY bid),
i AS (SELECT bid, COUNT(*) AS holdable FROM copies WHERE {HOLDABLE_SQL_PREDICATE} GROUP BY bid),
oo AS ({COPIES_ON_ORDER_SQL}),
p AS ({RECEIVED_NOT_CATALOGUED_SQL}),
t AS (
  SELECT b.bid, h.holds, i.holdable, oo.on_order, p.pending,
    COALESCE(i.holdable, 0) + COALESCE(oo.on_order, 0) + COALESCE(p.pending, 0) AS g
  FROM bibs b LEFT JOIN h ON b.bid = h.bid LEFT JOIN i ON b.bid = i.bid
  LEFT JOIN oo ON b.bid = oo.bid LEFT JOIN p ON b.bid = p.bid
)
SELECT bid, holds, holdable, on_order, pending,
  CAST(holds AS DOUBLE) / CASE WHEN g <= 0 THEN 1 ELSE g END AS gate_ratio
FROM t
"""

# --------------------------------------------------------------- formats ---

FORMAT_RULES_SQL = """
CASE WHEN regexp_matches({f}, 'dvd|blu', 'i') THEN 10.0
     WHEN regexp_matches({f}, 'book$|large', 'i') THEN 4.0
     WHEN regexp_matches({f}, 'music', 'i') THEN 5.0
     WHEN regexp_matches({f}, 'cd|playaway', 'i') THEN 6.0 END
"""


def format_thresholds(bibs: DataFrame, codes: CodeTables) -> DataFrame:
    """Minimum hold ratio each title's format needs; unmatched formats are not admitted."""
    df = bibs.select("bid", "format").join(codes.formats(), "format", "left")
    min_ratio = format_min_ratio(F.col("format_name"))
    return df.select(
        "bid",
        F.col("format_name").alias("format"),
        min_ratio.alias("min_ratio"),
        (F.col("format_name").isNull() | min_ratio.isNotNull()).alias("admitted"),
    )


FORMAT_THRESHOLDS_SQL = f"""
WITH f AS (SELECT number, name FROM codes WHERE kind = 'format' AND number IS NOT NULL),
t AS (SELECT b.bid, f.name AS format FROM bibs b LEFT JOIN f ON b.format = f.number)
SELECT bid, format, CAST({FORMAT_RULES_SQL.format(f='format')} AS DOUBLE) AS min_ratio,
  format IS NULL OR ({FORMAT_RULES_SQL.format(f='format')}) IS NOT NULL AS admitted
FROM t
"""

# ------------------------------------------------------------ high holds ---


def _high_holds_base(bibs: DataFrame, title_holds: DataFrame, copies: DataFrame,
                     order_lines: DataFrame, codes: CodeTables, rules: HoldRules) -> DataFrame:
    copy_supply = _copy_supply(copies, rules)
    order_supply = _order_supply(order_lines, copy_supply, rules)
    holds = active_holds_per_title(title_holds)
    return (
        bibs.select("bid", "author", "title", "isbn", "format")
        .join(holds, "bid")
        .join(copy_supply.select("bid", "holdable"), "bid", "left")
        .join(order_supply.select("bid", "on_order", "pending", "placeholder_pending", "has_placeholder_line"), "bid", "left")
        .join(codes.formats(), "format", "left")
    )


def _on_order_or_pending(pending: str) -> Column:
    onord = F.col("on_order")
    return F.when(onord.isNull() | (onord == 0), F.coalesce(F.col(pending), F.lit(0))).otherwise(onord)


def high_holds(bibs: DataFrame, title_holds: DataFrame, copies: DataFrame, order_lines: DataFrame,
               codes: CodeTables, rules: HoldRules = RULES) -> DataFrame:
    """Titles whose hold queue is too long for their supply, after per-format thresholds.

    The gate divides holds by all supply (holdable + on order + pending); the
    reported ratio divides by holdable plus either on order or pending.
    """
    df = _high_holds_base(bibs, title_holds, copies, order_lines, codes, rules)
    gated = df.filter(F.col("holds") / _gate_denominator("holdable", "on_order", "pending") > F.lit(rules.gate_ratio))
    items = F.coalesce(F.col("holdable"), F.lit(0))
    shown = gated.select(
        "bid", "author", "title", "isbn", F.col("format_name").alias("format"), "holds",
        items.alias("items"), _on_order_or_pending("pending").alias("on_order"),
    )
    denom = F.col("items") + F.col("on_order")
    with_ratio = shown.withColumn(
        "ratio", (F.col("holds") / F.when(denom == 0, F.lit(1)).otherwise(denom)).cast("double")
    )
    minimum = format_min_ratio(F.col("format"))
    return with_ratio.filter(F.col("format").isNull() | (F.col("ratio") >= minimum))


HIGH_HOLDS_SQL = f"""
WITH h AS (SELECT bid, COUNT(*) AS holds FROM title_holds WHERE transcode = 'R*' GROUP BY bid),
i AS (SELECT bid, COUNT(*) AS items FROM copies WHERE {HOLDABLE_SQL_PREDICATE} GROUP BY bid),
oo AS ({COPIES_ON_ORDER_SQL}),
p AS ({RECEIVED_NOT_CATALOGUED_SQL}),
f AS (SELECT number, name FROM codes WHERE kind = 'format' AND number IS NOT NULL),
base AS (
  SELECT b.bid, b.author, b.title, b.isbn, f.name AS format, h.holds,
    COALESCE(i.items, 0) AS items, oo.on_order AS onord, p.pending AS pend,
    COALESCE(i.items, 0) + COALESCE(oo.on_order, 0) + COALESCE(p.pending, 0) AS g
  FROM bibs b JOIN h ON b.bid = h.bid LEFT JOIN i ON b.bid = i.bid
  LEFT JOIN oo ON b.bid = oo.bid LEFT JOIN p ON b.bid = p.bid LEFT JOIN f ON b.format = f.number
),
gated AS (
  SELECT *, CASE WHEN onord IS NULL OR onord = 0 THEN COALESCE(pend, 0) ELSE onord END AS on_order
  FROM base WHERE CAST(holds AS DOUBLE) / CASE WHEN g <= 0 THEN 1 ELSE g END > 4
),
r AS (
  SELECT *, CAST(holds AS DOUBLE) / CASE WHEN items + on_order = 0 THEN 1 ELSE items + on_order END AS ratio
  FROM gated
)
SELECT bid, author, title, isbn, format, holds, items, CAST(on_order AS BIGINT) AS on_order, ratio FROM r
WHERE format IS NULL OR ratio >= {FORMAT_RULES_SQL.format(f='format')}
"""


def high_holds_placeholder(bibs: DataFrame, title_holds: DataFrame, copies: DataFrame, order_lines: DataFrame,
                           codes: CodeTables, rules: HoldRules = RULES) -> DataFrame:
    """High holds where pending copies come only from placeholder-only titles; no format rules."""
    df = _high_holds_base(bibs, title_holds, copies, order_lines, codes, rules)
    df = df.withColumn(
        "pend", F.when(F.col("has_placeholder_line"), F.col("placeholder_pending"))
    )
    gated = df.filter(F.col("holds") / _gate_denominator("holdable", "on_order", "pend") > F.lit(rules.gate_ratio))
    return gated.select(
        "bid", "author", "title", "isbn", F.col("format_name").alias("format"), "holds",
        F.coalesce(F.col("holdable"), F.lit(0)).alias("items"),
        _on_order_or_pending("pend").alias("on_order"),
    )


HIGH_HOLDS_PLACEHOLDER_SQL = f"""
WITH h AS (SELECT bid, COUNT(*) AS holds FROM title_holds WHERE transcode = 'R*' GROUP BY bid),
i AS (SELECT bid, COUNT(*) AS items FROM copies WHERE {HOLDABLE_SQL_PREDICATE} GROUP BY bid),
oo AS ({COPIES_ON_ORDER_SQL}),
p AS ({PLACEHOLDER_PENDING_SQL}),
f AS (SELECT number, name FROM codes WHERE kind = 'format' AND number IS NOT NULL),
base AS (
  SELECT b.bid, b.author, b.title, b.isbn, f.name AS format, h.holds,
    COALESCE(i.items, 0) AS items, oo.on_order AS onord, p.pending AS pend,
    COALESCE(i.items, 0) + COALESCE(oo.on_order, 0) + COALESCE(p.pending, 0) AS g
  FROM bibs b JOIN h ON b.bid = h.bid LEFT JOIN i ON b.bid = i.bid
  LEFT JOIN oo ON b.bid = oo.bid LEFT JOIN p ON b.bid = p.bid LEFT JOIN f ON b.format = f.number
)
SELECT bid, author, title, isbn, format, holds, items,
  CAST(CASE WHEN onord IS NULL OR onord = 0 THEN COALESCE(pend, 0) ELSE onord END AS BIGINT) AS on_order
FROM base WHERE CAST(holds AS DOUBLE) / CASE WHEN g <= 0 THEN 1 ELSE g END > 4
"""

# -------------------------------------------------------- branch pressure ---


def branch_hold_pressure(title_holds: DataFrame, copies: DataFrame, rules: HoldRules = RULES) -> DataFrame:
    """Active holds waiting at each pickup branch against the holdable copies it owns."""
    waiting = (
        title_holds.filter(F.col("pickupbranch").isNotNull())
        .groupBy(F.col("pickupbranch").alias("branch"))
        .agg(F.count_if(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)).alias("active_holds"))
    )
    owned = (
        holdable_copies(copies, rules)
        .groupBy(F.col("owningbranch").alias("branch"))
        .agg(F.count(F.lit(1)).alias("holdable"))
    )
    df = waiting.join(owned, "branch", "full")
    holds = F.coalesce(F.col("active_holds"), F.lit(0))
    holdable = F.coalesce(F.col("holdable"), F.lit(0))
    return df.select(
        "branch", holds.alias("active_holds"), holdable.alias("holdable"),
        F.when(holdable > 0, holds / holdable).cast("double").alias("pressure"),
    )


BRANCH_HOLD_PRESSURE_SQL = f"""
WITH w AS (SELECT pickupbranch AS branch, COUNT(*) FILTER (WHERE transcode = 'R*') AS active_holds
           FROM title_holds WHERE pickupbranch IS NOT NULL GROUP BY pickupbranch),
o AS (SELECT owningbranch AS branch, COUNT(*) AS holdable FROM copies WHERE {HOLDABLE_SQL_PREDICATE} GROUP BY owningbranch)
SELECT COALESCE(w.branch, o.branch) AS branch, COALESCE(w.active_holds, 0) AS active_holds,
  COALESCE(o.holdable, 0) AS holdable,
  CASE WHEN COALESCE(o.holdable, 0) > 0 THEN CAST(COALESCE(w.active_holds, 0) AS DOUBLE) / o.holdable END AS pressure
FROM w FULL OUTER JOIN o ON w.branch = o.branch
"""

def hold_queue_age(title_holds: DataFrame, bibs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each title's active holds have waited at ``as_of``.

    Queue length, the oldest hold's placement time, its whole days of
    waiting, and the mean wait in fractional days.  Titles missing from the
    catalogue are kept with a NULL title so deleted records stay visible.
    """
    now = ts_lit(as_of)
    active = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE))
    per_title = active.groupBy("bid").agg(
        F.count(F.lit(1)).alias("holds"),
        F.min("placed").alias("oldest_placed"),
        F.avg(elapsed_days(F.col("placed"), now)).alias("avg_wait_days"),
    )
    return per_title.join(bibs.select("bid", "title"), "bid", "left").select(
        "bid", "title", "holds", "oldest_placed",
        whole_days(F.col("oldest_placed"), now).alias("max_wait_days"), "avg_wait_days",
    )


HOLD_QUEUE_AGE_SQL = """
WITH h AS (SELECT bid, COUNT(*) AS holds, MIN(placed) AS oldest_placed,
             AVG((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(placed)) / 86400000000.0) AS avg_wait_days
           FROM title_holds WHERE transcode = 'R*' GROUP BY bid)
SELECT h.bid, b.title, h.holds, h.oldest_placed,
  CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(h.oldest_placed)) / 86400000000.0) AS BIGINT)
    AS max_wait_days,
  h.avg_wait_days
FROM h LEFT JOIN bibs b ON h.bid = b.bid
"""


# -------------------------------------------------------------- snapshots ---


def high_holds_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Titles entering or leaving the high-holds list between two runs."""
    prev = previous.select("bid", F.col("title").alias("title_before"), F.col("holds").alias("holds_before"),
                           F.col("ratio").alias("ratio_before"))
    cur = current.select("bid", F.col("title").alias("title_after"), F.col("holds").alias("holds_after"),
                         F.col("ratio").alias("ratio_after"))
    df = prev.join(cur, "bid", "full")
    change = F.when(F.col("holds_before").isNull(), F.lit("entered")).when(F.col("holds_after").isNull(), F.lit("left"))
    return df.select(
        "bid", F.coalesce(F.col("title_after"), F.col("title_before")).alias("title"), change.alias("change"),
        "holds_before", "holds_after", "ratio_before", "ratio_after",
    ).filter(F.col("change").isNotNull())


def high_holds_changes_from_snapshots(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """Changes between the two most recent kept snapshots of the high-holds report."""
    snaps = read_snapshots(spark, snapshots_path)
    runs = read_runs(spark, snapshots_path).orderBy(F.col("run_date").desc(), F.col("run_seq").desc()).limit(2).collect()
    if len(runs) < 2:
        raise ValueError("need two kept snapshots to compare")
    (cur_date, cur_seq), (prev_date, prev_seq) = runs[0], runs[1]

    def run(day, seq):
        return snaps.filter((F.col("run_date") == F.lit(day)) & (F.col("run_seq") == F.lit(seq)))

    return high_holds_changes(run(prev_date, prev_seq), run(cur_date, cur_seq))


def run_high_holds(spark: SparkSession, data_dir: str, snapshots_path: str,
                   run_date: dt.date | None = None) -> int:
    """On-demand job: compute the report and keep it as a new dated snapshot.

    Rows are written by format, then ratio (ties by ``bid``), the order staff
    read the list in; the range-partitioned sort keeps that order across the
    snapshot's files.
    """
    day = run_date or DEFAULT_AS_OF.date()
    report = high_holds_query(spark, data_dir).orderBy(F.col("format").asc_nulls_last(), "ratio", "bid")
    return write_snapshot(report, snapshots_path, day)


# ------------------------------------------------------------- loaders ---


def active_holds_per_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``active_holds_per_title`` over the extracts in ``data_dir``, with default parameters."""
    return active_holds_per_title(Tables(spark, data_dir).title_holds)


def orphan_title_holds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``orphan_title_holds`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return orphan_title_holds(t.title_holds, t.bibs)


def holdable_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``holdable_copies`` over the extracts in ``data_dir``, with default parameters."""
    return holdable_copies(Tables(spark, data_dir).copies)


def copies_on_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``copies_on_order`` over the extracts in ``data_dir``, with default parameters."""
    return copies_on_order(Tables(spark, data_dir).order_lines)


def newest_copy_per_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``newest_copy_per_title`` over the extracts in ``data_dir``, with default parameters."""
    return newest_copy_per_title(Tables(spark, data_dir).copies)


def received_not_catalogued_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``received_not_catalogued`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return received_not_catalogued(t.order_lines, t.copies)


def placeholder_pending_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``placeholder_pending`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return placeholder_pending(t.copies, t.order_lines)


def stale_placeholders_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             days: int = 30) -> DataFrame:
    """``stale_placeholders`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return stale_placeholders(t.copies, t.bibs, as_of, days)


def title_supply_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title_supply_demand`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return title_supply_demand(t.bibs, t.title_holds, t.copies, t.order_lines)


def format_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``format_thresholds`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return format_thresholds(t.bibs, CodeTables(t.codes))


def high_holds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``high_holds`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return high_holds(t.bibs, t.title_holds, t.copies, t.order_lines, CodeTables(t.codes))


def high_holds_placeholder_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``high_holds_placeholder`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return high_holds_placeholder(t.bibs, t.title_holds, t.copies, t.order_lines, CodeTables(t.codes))


def hold_queue_age_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``hold_queue_age`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return hold_queue_age(t.title_holds, t.bibs, as_of)


def branch_hold_pressure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``branch_hold_pressure`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return branch_hold_pressure(t.title_holds, t.copies)
