"""Monitoring of the notice and bounce jobs from their log messages.

Each message body is parsed once with built-in regex and string functions
into counts and markers; checks and alert labels are boolean columns over
those.  Repeated deliveries of a message are dropped on ``message_id``, after
parsing where no text is asked for, so that bodies aren't shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens import config
from circlens.config import DEFAULT_AS_OF, LogRules
from circlens.functions.logs import bounce_checks, count_digit_columns, log_kind, log_metric_columns, notice_checks
from circlens.functions.time import ts_lit
from circlens.operators.rows import once_per_key
from circlens.sources.tables import Tables

RULES = LogRules()


def read_mail_log(mail_log: DataFrame, label: str = RULES.label) -> DataFrame:
    """Messages filed under ``label``, once per ``message_id``."""
    df = mail_log.filter(F.col("label") == F.lit(label)).select("message_id", "thread_id", "subject", "body", "ts")
    return once_per_key(df, "message_id")


READ_MAIL_LOG_SQL = """
SELECT DISTINCT message_id, thread_id, subject, body, ts FROM mail_log WHERE label = 'email-logs'
"""


def log_metrics(mail_log: DataFrame, rules: LogRules = RULES) -> DataFrame:
    """Kind, counts and completion markers of every message (all labels)."""
    return once_per_key(_parsed(mail_log, rules).select(
        "message_id", "thread_id", "kind", "sent", "total", "bounces", "relay", "shutdown", "done"
    ), "message_id")


def _parsed(messages: DataFrame, rules: LogRules) -> DataFrame:
    """Kind, counts (as numbers and as exact digit strings) and markers of each message."""
    body = F.col("body")
    return messages.select(
        "message_id", "thread_id", log_kind(F.col("subject")).alias("kind"),
        *[c.alias(n) for n, c in log_metric_columns(body, rules).items()],
        *[c.alias(n) for n, c in count_digit_columns(body, rules).items()],
    )


def _first_number_sql(pattern: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(body, '{pattern}', {group}), '') AS BIGINT)"


LOG_METRICS_SQL = f"""
WITH m AS (SELECT DISTINCT message_id, thread_id, subject, body FROM mail_log)
SELECT message_id, thread_id,
  CASE WHEN contains(subject, 'notice') THEN 'notice' WHEN contains(subject, 'bounce') THEN 'bounce' END AS kind,
  {_first_number_sql('Sent (\\d+) out of (\\d+)', 1)} AS sent,
  {_first_number_sql('Sent (\\d+) out of (\\d+)', 2)} AS total,
  {_first_number_sql('(\\d+) Messages found', 1)} AS bounces,
  contains(body, 'SMTP Server: relay.example.org') AS relay,
  contains(lower(body), 'entering outputmanager shutdown') AS shutdown,
  contains(lower(body), 'done parsing email') AS done
FROM m
"""


def notice_run_checks(mail_log: DataFrame, rules: LogRules = RULES) -> DataFrame:
    """Failure and volume checks for every notice-run message."""
    m = _parsed(mail_log, rules).filter(F.col("kind") == "notice")
    checks = notice_checks(F.col("sent_digits"), F.col("total_digits"), F.col("relay"), rules)
    return once_per_key(m.select("message_id", *[c.alias(n) for n, c in checks.items()]), "message_id")


NOTICE_RUN_CHECKS_SQL = f"""
WITH m AS ({LOG_METRICS_SQL}),
a AS (SELECT *, COALESCE(sent = total, FALSE) AS agree FROM m WHERE kind = 'notice')
SELECT message_id, NOT agree OR NOT relay AS failure, agree AND sent > 300 AS high_volume,
  agree AND sent < 50 AS low_volume
FROM a
"""


def bounce_run_checks(mail_log: DataFrame, rules: LogRules = RULES) -> DataFrame:
    """Completeness and volume checks for every bounce-run message."""
    m = _parsed(mail_log, rules).filter(F.col("kind") == "bounce")
    checks = bounce_checks(F.col("bounce_digits"), F.col("shutdown"), F.col("done"), rules)
    return once_per_key(m.select("message_id", *[c.alias(n) for n, c in checks.items()]), "message_id")


BOUNCE_RUN_CHECKS_SQL = f"""
WITH m AS ({LOG_METRICS_SQL})
SELECT message_id, NOT (shutdown AND done) OR bounces IS NULL AS incomplete,
  COALESCE(bounces > 35, FALSE) AS high_bounce, COALESCE(bounces < 5, FALSE) AS low_bounce
FROM m WHERE kind = 'bounce'
"""


def recent_threads(mail_log: DataFrame, label: str = RULES.label, k: int = 4) -> DataFrame:
    """The ``k`` most recently active threads with each one's first message.

    Threads are summarised by one aggregate; the top ``k`` is a per-task
    top-k and merge, and ranks are numbered on those ``k`` rows only.
    """
    msgs = read_mail_log(mail_log, label)
    threads = msgs.groupBy("thread_id").agg(
        F.max("ts").alias("last_ts"),
        F.min_by("message_id", F.struct("ts", "message_id")).alias("first_message_id"),
    )
    order = [F.col("last_ts").desc(), F.col("thread_id").desc()]
    top = threads.orderBy(*order).limit(k)
    return top.select(
        "thread_id", "first_message_id", "last_ts", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


RECENT_THREADS_SQL = """
WITH m AS (SELECT DISTINCT message_id, thread_id, ts FROM mail_log WHERE label = 'email-logs'),
t AS (SELECT thread_id, MAX(ts) AS last_ts, arg_min(message_id, (ts, message_id)) AS first_message_id
      FROM m GROUP BY thread_id),
r AS (SELECT thread_id, first_message_id, last_ts,
        CAST(row_number() OVER (ORDER BY last_ts DESC, thread_id DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 4
"""


def alert_labels(rules: LogRules = RULES):
    """Array of alert labels raised by one message, from its kind, counts and markers."""
    kind = F.col("kind")
    n = notice_checks(F.col("sent_digits"), F.col("total_digits"), F.col("relay"), rules)
    b = bounce_checks(F.col("bounce_digits"), F.col("shutdown"), F.col("done"), rules)
    is_notice, is_bounce = kind == "notice", kind == "bounce"
    return F.array_compact(F.array(
        F.when(is_notice & n["failure"], F.lit(config.ALERT_NOTICE_FAILURE)),
        F.when(is_notice & n["high_volume"], F.lit(config.ALERT_HIGH_VOLUME)),
        F.when(is_notice & n["low_volume"], F.lit(config.ALERT_LOW_VOLUME)),
        F.when(is_bounce & b["incomplete"], F.lit(config.ALERT_BOUNCE_INCOMPLETE)),
        F.when(is_bounce & b["high_bounce"], F.lit(config.ALERT_HIGH_BOUNCE)),
        F.when(is_bounce & b["low_bounce"], F.lit(config.ALERT_LOW_BOUNCE)),
    ))


def message_alerts(messages: DataFrame, rules: LogRules = RULES) -> DataFrame:
    """One row per (message, raised alert) for already de-duplicated messages."""
    return _parsed(messages, rules).select("message_id", "thread_id", F.explode(alert_labels(rules)).alias("label"))


def log_monitor(mail_log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, rules: LogRules = RULES) -> DataFrame:
    """Alerts for threads whose first message falls in the 24 hours before ``as_of`` (both ends open)."""
    msgs = read_mail_log(mail_log, rules.label)
    first = msgs.groupBy("thread_id").agg(
        F.min_by(F.struct("message_id", "subject", "body", "ts"), F.struct("ts", "message_id")).alias("m")
    ).select("thread_id", "m.*")
    start = ts_lit(as_of - dt.timedelta(hours=rules.window_hours))
    recent = first.filter((F.col("ts") > start) & (F.col("ts") < ts_lit(as_of)))
    return message_alerts(recent, rules).select("thread_id", "label").distinct()


ALERTS_SQL = """
SELECT message_id, thread_id, unnest(list_filter([
  CASE WHEN kind = 'notice' AND (NOT agree OR NOT relay) THEN 'notice_failure' END,
  CASE WHEN kind = 'notice' AND agree AND sent > 300 THEN 'high_volume' END,
  CASE WHEN kind = 'notice' AND agree AND sent < 50 THEN 'low_volume' END,
  CASE WHEN kind = 'bounce' AND (NOT (shutdown AND done) OR bounces IS NULL) THEN 'bounce_incomplete' END,
  CASE WHEN kind = 'bounce' AND COALESCE(bounces > 35, FALSE) THEN 'high_bounce' END,
  CASE WHEN kind = 'bounce' AND COALESCE(bounces < 5, FALSE) THEN 'low_bounce' END
], lambda x: x IS NOT NULL)) AS label
FROM a
"""

_PARSED_SQL = LOG_METRICS_SQL.replace("FROM mail_log", "FROM mail_log WHERE label = 'email-logs'")

LOG_MONITOR_SQL = f"""
WITH m AS ({_PARSED_SQL}),
d AS (SELECT DISTINCT message_id, thread_id, ts FROM mail_log WHERE label = 'email-logs'),
f AS (SELECT thread_id, arg_min(message_id, (ts, message_id)) AS message_id, MIN(ts) AS ts FROM d GROUP BY thread_id),
a AS (SELECT m.*, COALESCE(m.sent = m.total, FALSE) AS agree FROM m JOIN f ON m.message_id = f.message_id
      WHERE f.ts > TIMESTAMP '2024-06-30 00:00:00' AND f.ts < TIMESTAMP '2024-07-01 00:00:00'),
x AS ({ALERTS_SQL})
SELECT DISTINCT thread_id, label FROM x
"""

STREAM_LOG_ALERTS_SQL = f"""
WITH m AS ({_PARSED_SQL}),
a AS (SELECT *, COALESCE(sent = total, FALSE) AS agree FROM m),
x AS ({ALERTS_SQL})
SELECT message_id, thread_id, label FROM x
"""

# ------------------------------------------------------------- loaders ---


def read_mail_log_query(spark: SparkSession, data_dir: str, label: str = RULES.label) -> DataFrame:
    """``read_mail_log`` over the extracts in ``data_dir``, with default parameters."""
    return read_mail_log(Tables(spark, data_dir).mail_log, label)


def log_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``log_metrics`` over the extracts in ``data_dir``, with default parameters."""
    return log_metrics(Tables(spark, data_dir).mail_log)


def notice_run_checks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``notice_run_checks`` over the extracts in ``data_dir``, with default parameters."""
    return notice_run_checks(Tables(spark, data_dir).mail_log)


def bounce_run_checks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bounce_run_checks`` over the extracts in ``data_dir``, with default parameters."""
    return bounce_run_checks(Tables(spark, data_dir).mail_log)


def recent_threads_query(spark: SparkSession, data_dir: str, label: str = RULES.label, k: int = 4) -> DataFrame:
    """``recent_threads`` over the extracts in ``data_dir``, with default parameters."""
    return recent_threads(Tables(spark, data_dir).mail_log, label, k)


def log_monitor_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``log_monitor`` over the extracts in ``data_dir``, with default parameters."""
    return log_monitor(Tables(spark, data_dir).mail_log, as_of)
