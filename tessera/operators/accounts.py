"""Signs of stolen or guessed accounts in the authentication log.

All of these follow one account or address through time, and a service account or a gateway
can hold a large share of the log.  So they use the time-bucketed operators of
:mod:`tessera.operators.sequence`, whose tasks hold one key's events of one hour, and joins that
meet every event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import micros_since_epoch, time_from_micros
from tessera.operators.auth import (CLEAN_AUTH_LOG_SQL, FAILED_LOGIN, LOGIN, MICROS_BUCKET, clean_auth_log,
                                    dedup_events, login_events)
from tessera.operators.sequence import run_starts, running_total, with_next

PASSWORD_RESET = "PASSWORD_RESET"
SECOND = 1_000_000
DAY = 86_400 * SECOND


def logins_after_failures(raw: DataFrame, min_failures: int = 3, bucket_micros: int = MICROS_BUCKET) -> DataFrame:
    """Successful logins after ``min_failures`` or more failed ones on the account since its last success.

    ``(event_id, login, ip, ts, n_failed, first_failed_at, n_failed_ips)``.  Every failure is
    assigned to the account's next login, so failures are counted per login and task before they
    are shuffled, however long an attack lasts.
    """
    events = dedup_events(clean_auth_log(raw), "ip", "action", "login", "ts").where(
        F.col("action").isin(LOGIN, FAILED_LOGIN) & F.col("login").isNotNull() & F.col("ts").isNotNull())
    events = events.select("login", micros_since_epoch("ts").alias("us"), "event_id", "ip",
                           (F.col("action") == LOGIN).alias("success"))
    failures = with_next(events, ["login"], "us", ["event_id"], F.col("success"), ["ip"], bucket_micros) \
        .where(~F.col("success") & F.col("next").isNotNull())
    return failures.groupBy("next.event_id", "login", "next.ip", F.col("next.us").alias("next_us")).agg(
        F.count(F.lit(1)).alias("n_failed"), F.min("us").alias("first_us"),
        F.count_distinct(failures["ip"]).alias("n_failed_ips")) \
        .where(F.col("n_failed") >= min_failures) \
        .select("event_id", "login", "ip", time_from_micros("next_us").alias("ts"), "n_failed",
                time_from_micros("first_us").alias("first_failed_at"), "n_failed_ips")


def _first_uses(raw: DataFrame) -> DataFrame:
    """``(login, ip, us, n_known_ips)``: when an account first logs in from an address other than its
    first ones, and from how many it did so before."""
    # Redelivered events change no minimum, so they need not be removed.
    first = login_events(clean_auth_log(raw)).groupBy("login", "ip").agg(F.min("ts").alias("ts")) \
        .select("login", "ip", micros_since_epoch("ts").alias("us"))
    return running_total(first, ["login"], "us", F.lit(1), DAY, upto=-1, name="n_known_ips") \
        .where(F.col("n_known_ips") > 0)


def new_address_logins(raw: DataFrame) -> DataFrame:
    """``(login, ip, first_at, n_known_ips)``: first logins from an address that the account had not used before.

    The addresses of an account's very first moment are not new.
    """
    return _first_uses(raw).select("login", "ip", time_from_micros("us").alias("first_at"), "n_known_ips")


def account_takeovers(raw: DataFrame, within_micros: int = DAY, bucket_micros: int = MICROS_BUCKET) -> DataFrame:
    """First logins from a new address that a password reset of the account follows within a day.

    ``(login, ip, first_at, reset_at, same_address)``: the first such reset, and whether any came
    from that address.  The first reset is the next one in the account's sequence, not the smallest of
    all pairs of logins and resets.
    """
    first = _first_uses(raw).select("login", "ip", "us")
    resets = clean_auth_log(raw).where((F.col("action") == PASSWORD_RESET) & F.col("login").isNotNull()
                                       & F.col("ts").isNotNull()) \
        .select("login", "ip", micros_since_epoch("ts").alias("us")).distinct()
    # A reset at the very moment of the login sorts after it and counts.
    both = first.withColumn("reset", F.lit(False)).union(resets.withColumn("reset", F.lit(True)))
    followed = with_next(both, ["login"], "us", ["reset"], F.col("reset"), [], bucket_micros) \
        .where(~F.col("reset") & (F.col("next.us") <= F.col("us") + within_micros))
    own = resets.withColumnRenamed("us", "own_us").join(first, ["login", "ip"]) \
        .where(F.col("own_us").between(F.col("us"), F.col("us") + within_micros)) \
        .select("login", "ip", F.lit(True).alias("same_address")).distinct()
    return followed.join(own, ["login", "ip"], "left").select(
        "login", "ip", time_from_micros("us").alias("first_at"), time_from_micros("next.us").alias("reset_at"),
        F.coalesce("same_address", F.lit(False)).alias("same_address"))


def password_spraying(raw: DataFrame, within_micros: int = 3600 * SECOND, min_logins: int = 3,
                      bucket_micros: int = MICROS_BUCKET) -> DataFrame:
    """Addresses that fail to log in to ``min_logins`` or more accounts within an hour.

    ``(ip, n_logins, peak_at, logins)``: the most accounts in any such hour, when one first held so
    many, and which.  A failure counts from its moment to an hour later.  An account's failures
    that overlap make one span, so the number of accounts in the hour before any moment is the number of spans open
    then: a running total of spans begun and ended.
    """
    failures = clean_auth_log(raw).where((F.col("action") == FAILED_LOGIN) & F.col("ip").isNotNull()
                                         & F.col("login").isNotNull() & F.col("ts").isNotNull()) \
        .select("ip", "login", micros_since_epoch("ts").alias("us"))
    spans = run_starts(failures, ["ip", "login"], "us", [], within_micros, bucket_micros, "start") \
        .groupBy("ip", "login", "start").agg((F.max("us") + within_micros).alias("end"))
    changes = spans.select("ip", F.inline(F.array(
        F.struct(F.col("start").alias("us"), F.lit(1).alias("by")),
        F.struct((F.col("end") + 1).alias("us"), F.lit(-1).alias("by"))))) \
        .groupBy("ip", "us").agg(F.sum("by").alias("by"))
    peaks = running_total(changes, ["ip"], "us", F.col("by"), bucket_micros, name="n_logins") \
        .groupBy("ip").agg(F.max(F.struct("n_logins", (-F.col("us")).alias("before"))).alias("most")) \
        .where(F.col("most.n_logins") >= min_logins) \
        .select("ip", "most.n_logins", (-F.col("most.before")).alias("peak"))
    return spans.join(peaks, "ip").where(F.col("peak").between(F.col("start"), F.col("end"))) \
        .groupBy("ip", "n_logins", "peak").agg(F.sort_array(F.collect_list("login")).alias("logins")) \
        .select("ip", "n_logins", time_from_micros("peak").alias("peak_at"), "logins")


# The same results as DuckDB SQL over a view ``auth_log``; the tests compare the two.
_EVENTS = f"SELECT DISTINCT * FROM ({CLEAN_AUTH_LOG_SQL}) c"

LOGINS_AFTER_FAILURES_SQL = f"""
SELECT max(event_id) FILTER (action = 'LOGIN') AS event_id, login, max(ip) FILTER (action = 'LOGIN') AS ip,
       max(ts) FILTER (action = 'LOGIN') AS ts, count(*) FILTER (action = 'FAILED_LOGIN')::BIGINT AS n_failed,
       min(ts) FILTER (action = 'FAILED_LOGIN') AS first_failed_at,
       count(DISTINCT ip) FILTER (action = 'FAILED_LOGIN')::BIGINT AS n_failed_ips
FROM (SELECT *, count(*) FILTER (action = 'LOGIN') OVER (
        PARTITION BY login ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
      FROM ({_EVENTS}) e
      WHERE action IN ('LOGIN', 'FAILED_LOGIN') AND login IS NOT NULL AND ts IS NOT NULL) r
GROUP BY login, run
HAVING count(*) FILTER (action = 'FAILED_LOGIN') >= 3 AND count(*) FILTER (action = 'LOGIN') = 1
"""

NEW_ADDRESS_LOGINS_SQL = f"""
SELECT login, ip, first_at, n_known_ips FROM (
  SELECT login, ip, min(ts) AS first_at, (rank() OVER (PARTITION BY login ORDER BY min(ts)) - 1)::BIGINT AS n_known_ips
  FROM ({_EVENTS}) e WHERE action = 'LOGIN' AND ip IS NOT NULL AND login IS NOT NULL AND ts IS NOT NULL
  GROUP BY login, ip) f
WHERE n_known_ips > 0
"""

ACCOUNT_TAKEOVERS_SQL = f"""
SELECT n.login, n.ip, n.first_at, min(r.ts) AS reset_at, coalesce(bool_or(r.ip = n.ip), false) AS same_address
FROM ({NEW_ADDRESS_LOGINS_SQL}) n JOIN ({_EVENTS}) r
  ON r.action = 'PASSWORD_RESET' AND r.login = n.login AND r.ts BETWEEN n.first_at AND n.first_at + INTERVAL 24 HOUR
GROUP BY n.login, n.ip, n.first_at
"""

PASSWORD_SPRAYING_SQL = f"""
WITH f AS (SELECT DISTINCT ip, login, ts FROM ({_EVENTS}) e
           WHERE action = 'FAILED_LOGIN' AND ip IS NOT NULL AND login IS NOT NULL AND ts IS NOT NULL),
     w AS (SELECT a.ip, a.ts, list_sort(list(DISTINCT b.login)) AS logins
           FROM (SELECT DISTINCT ip, ts FROM f) a JOIN f b
             ON a.ip = b.ip AND b.ts BETWEEN a.ts - INTERVAL 1 HOUR AND a.ts
           GROUP BY a.ip, a.ts)
SELECT ip, len(logins)::BIGINT AS n_logins, ts AS peak_at, logins
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY len(logins) DESC, ts) AS r FROM w) x
WHERE r = 1 AND len(logins) >= 3
"""
