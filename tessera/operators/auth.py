"""Authentication-log jobs: typing, quarantine, per-address and per-account views.

Raw ``auth_log`` rows carry addresses with trailing words, actions in any
case, event times in many broken forms and redelivered copies (the same
``event_id`` on an identical row).  :func:`clean_auth_log` types a row
without dropping it; the other operators decide what they keep.

Hot keys.  One gateway address carries a large share of all events and some
service accounts are just as busy.  Grouped aggregates here are combined
map-side; per-address and per-account sequences go through
:mod:`tessera.operators.sequence`, which splits a key into time buckets.
Distinct sets are built from distinct ``(ip, login)`` pairs, so the shuffle
that removes repeats is keyed on both columns and spreads a hot address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import (epoch_seconds, event_time, first_word,
                                        floor_seconds, micros_between, micros_since_epoch,
                                        truncate_ntz)
from tessera.operators.grouping import most_frequent, top_k, value_counts
from tessera.operators.sequence import run_starts, with_previous

LOGIN = "LOGIN"
FAILED_LOGIN = "FAILED_LOGIN"
SUSPICIOUS_GAP_SECONDS = 2
SECONDS_BUCKET = 600
MICROS_BUCKET = 3_600_000_000


def clean_auth_log(raw: DataFrame) -> DataFrame:
    """Typed log rows, one per raw row (copies included):
    ``(event_id, received_at, ip, action, login, ts, epoch_s)``."""
    typed = raw.select("event_id", "received_at", first_word("ip").alias("ip"),
                       first_word("action").alias("action"), "login",
                       event_time("ts").alias("ts"))
    return typed.withColumn("epoch_s", epoch_seconds("ts"))


def dedup_events(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id``, with the named columns only, or all if none is named.

    A redelivered event repeats its whole row, and cleaning is a function of
    the row, so removing repeated rows removes exactly the copies.  A
    ``distinct`` over the row plans as a hash aggregate, where
    ``dropDuplicates(["event_id"])`` would need a sort-based ``first()``.  Spark cannot
    drop unused grouping keys, so callers name the columns that have to travel.
    """
    return (df.select("event_id", *columns) if columns else df).distinct()


def dedup_auth_log(raw: DataFrame) -> DataFrame:
    """Raw log rows without redelivered copies."""
    return dedup_events(raw)


def auth_log_rejects(raw: DataFrame) -> DataFrame:
    """Events with no usable address or time, once each: ``(event_id, reason, raw_ts)``."""
    typed = raw.select("event_id", first_word("ip").alias("ip"),
                       event_time("ts").alias("ts_parsed"), F.col("ts").alias("raw_ts"))
    bad = typed.where(F.col("ip").isNull() | F.col("ts_parsed").isNull())
    reason = F.when(F.col("ip").isNull(), F.lit("ip")).otherwise(F.lit("ts"))
    return dedup_events(bad.select("event_id", reason.alias("reason"), "raw_ts"))


def ip_login_pairs(raw: DataFrame) -> DataFrame:
    """Distinct ``(ip, login)`` pairs over all rows and actions, NULLs left out."""
    pairs = raw.select(first_word("ip").alias("ip"), "login")
    return pairs.where(F.col("ip").isNotNull() & F.col("login").isNotNull()).distinct()


def logins_per_ip(raw: DataFrame) -> DataFrame:
    """``(ip, logins, n_logins)``: the sorted distinct logins of each address."""
    return ip_login_pairs(raw).groupBy("ip").agg(
        F.sort_array(F.collect_list("login")).alias("logins"),
        F.count(F.lit(1)).alias("n_logins"))


def distinct_login_count_per_ip(raw: DataFrame) -> DataFrame:
    """``(ip, n_logins)`` without building the sets."""
    return ip_login_pairs(raw).groupBy("ip").agg(F.count(F.lit(1)).alias("n_logins"))


def approx_logins_per_ip(raw: DataFrame, log_entries: int = 14) -> DataFrame:
    """``(ip, n_logins_est)`` from one theta sketch per address, merged map-side.

    A sketch keeps up to ``2 ** log_entries`` hashes: it is exact until it is full and
    within about 2% beyond, and a small address takes little room.
    """
    rows = raw.select(first_word("ip").alias("ip"), "login").dropna()
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(login, {log_entries}))")
    return rows.groupBy("ip").agg(sketch.cast("double").alias("n_logins_est"))


def top_ips_by_logins(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses with the most distinct logins: ``(rank, ip, n_logins)``."""
    ranked = top_k(distinct_login_count_per_ip(raw), [F.desc("n_logins"), F.asc("ip")], k)
    return ranked.select("rank", "ip", "n_logins")


def ips_per_login(raw: DataFrame) -> DataFrame:
    """``(login, ips, n_ips)``: sorted distinct addresses of each login."""
    return ip_login_pairs(raw).groupBy("login").agg(
        F.sort_array(F.collect_list("ip")).alias("ips"), F.count(F.lit(1)).alias("n_ips"))


def most_frequent_login_per_ip(raw: DataFrame) -> DataFrame:
    """``(ip, login, n_events)``: the login with most distinct events per address."""
    events = dedup_events(clean_auth_log(raw), "ip", "login")
    counts = value_counts(events, ["ip"], "login", "n_events")
    return most_frequent(counts, ["ip"], "login", "n_events")


def login_activity_by_account(raw: DataFrame) -> DataFrame:
    """Per login: events, successful and failed logins, first/last time, addresses."""
    events = dedup_events(clean_auth_log(raw), "login", "action", "ts", "ip") \
        .where(F.col("login").isNotNull())
    return events.groupBy("login").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("action") == LOGIN).alias("n_login"),
        F.count_if(F.col("action") == FAILED_LOGIN).alias("n_failed"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_distinct("ip").alias("n_ips"))


def hourly_logins_per_ip(raw: DataFrame) -> DataFrame:
    """``(ip, hour_start, n_events, n_logins)`` for LOGIN events."""
    events = login_events(dedup_events(clean_auth_log(raw), "ip", "action", "login", "ts"))
    return events.groupBy("ip", truncate_ntz("ts", 3_600_000_000).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("login").alias("n_logins"))


def failed_logins_by_ip(raw: DataFrame) -> DataFrame:
    """``(ip, n_failed, n_login, failure_ratio)``; the ratio is NULL with no attempts."""
    events = dedup_events(clean_auth_log(raw), "ip", "action").where(F.col("ip").isNotNull())
    counts = events.groupBy("ip").agg(
        F.count_if(F.col("action") == FAILED_LOGIN).alias("n_failed"),
        F.count_if(F.col("action") == LOGIN).alias("n_login"))
    attempts = F.col("n_failed") + F.col("n_login")
    return counts.withColumn("failure_ratio",
                             F.when(attempts > 0, F.col("n_failed") / attempts))


def late_arrivals(raw: DataFrame, min_delay_seconds: int = 300) -> DataFrame:
    """Events that landed more than ``min_delay_seconds`` after they happened."""
    events = dedup_events(clean_auth_log(raw), "ip", "login", "ts", "received_at") \
        .where(F.col("ts").isNotNull())
    # floor(delay) > limit exactly when received_at >= ts + (limit + 1) s.  Written
    # that way the test names ``ts`` once, so pushing it below the projection
    # does not repeat the time parse.
    late = events.where(F.col("received_at")
                        >= F.timestamp_add("SECOND", F.lit(min_delay_seconds + 1), F.col("ts")))
    delay = floor_seconds(micros_between("ts", "received_at"))
    return late.select("event_id", "ip", "login", "ts", "received_at",
                       delay.alias("delay_seconds"))


def login_events(events: DataFrame) -> DataFrame:
    """Cleaned events whose action is exactly LOGIN, with address, login and time.

    The time test is on ``ts`` rather than ``epoch_s`` (NULL exactly when ``ts``
    is): Spark pushes the test below the projection and inlines the column's
    expression, and ``epoch_s`` would repeat the time parse several times.
    """
    return events.where((F.col("action") == LOGIN) & F.col("ip").isNotNull()
                        & F.col("login").isNotNull() & F.col("ts").isNotNull())


def event_gaps(raw: DataFrame, bucket_seconds: int = SECONDS_BUCKET) -> DataFrame:
    """Each event with the previous event of its address and action.

    ``(ip, action, login, epoch_s, prev_login, gap_seconds)``; order within an
    ``(ip, action)`` is by ``epoch_s`` then login; copies stay separate.
    """
    events = clean_auth_log(raw).where(
        F.col("ip").isNotNull() & F.col("action").isNotNull() & F.col("login").isNotNull()
        & F.col("ts").isNotNull()).select("ip", "action", "login", "epoch_s")
    prev = with_previous(events, ["ip", "action"], "epoch_s", ["login"],
                         ["login", "epoch_s"], bucket_seconds)
    return prev.select("ip", "action", "login", "epoch_s", "prev_login",
                       (F.col("epoch_s") - F.col("prev_epoch_s")).alias("gap_seconds"))


def login_pairs(events: DataFrame, bucket_seconds: int = SECONDS_BUCKET) -> DataFrame:
    """Neighbouring events of one address by different logins, from cleaned events.

    ``events`` holds ``(ip, login, epoch_s)`` rows, already restricted to one
    action and free of NULLs.  Returns ``(ip, prev_login, login, epoch_s,
    gap_seconds)`` with no bound on the gap.  Redelivered copies add nothing:
    a copy sorts next to its original and has the same login, so the pair it
    forms is dropped.
    """
    prev = with_previous(events.select("ip", "login", "epoch_s"), ["ip"], "epoch_s", ["login"],
                         ["login", "epoch_s"], bucket_seconds)
    pairs = prev.where(F.col("prev_login").isNotNull() & (F.col("prev_login") != F.col("login")))
    return pairs.select("ip", "prev_login", "login", "epoch_s",
                        (F.col("epoch_s") - F.col("prev_epoch_s")).alias("gap_seconds"))


def adjacent_login_pairs(raw: DataFrame, bucket_seconds: int = SECONDS_BUCKET) -> DataFrame:
    """Neighbouring LOGIN events of one address by different logins (see :func:`login_pairs`)."""
    return login_pairs(login_events(clean_auth_log(raw)), bucket_seconds)


def suspicious_logins(raw: DataFrame, max_gap_seconds: int = SUSPICIOUS_GAP_SECONDS,
                      bucket_seconds: int = SECONDS_BUCKET) -> DataFrame:
    """Neighbouring LOGINs from one address by different logins at most ``max_gap_seconds`` apart."""
    pairs = adjacent_login_pairs(raw, bucket_seconds)
    return pairs.where(F.col("gap_seconds") <= max_gap_seconds)


def gap_histogram(raw: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """``(gap_seconds, n_pairs)`` over neighbouring LOGIN pairs up to ``max_gap_seconds``."""
    pairs = suspicious_logins(raw, max_gap_seconds)
    return pairs.groupBy("gap_seconds").agg(F.count(F.lit(1)).alias("n_pairs"))


THRESHOLDS = (0, 1, 2, 5, 10, 30, 60, 600)


def suspicious_pairs_by_threshold(raw: DataFrame,
                                  thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """``(max_gap_seconds, n_pairs, n_ips)`` for several gap bounds at once.

    Pairs are formed once.  A grouped aggregate per address counts its pairs
    under every bound and keeps its smallest gap; a global aggregate then sums
    them, and ``stack`` turns the single row into one row per bound, so every
    bound is present even when it flags nothing.
    """
    pairs = suspicious_logins(raw, max(thresholds))
    per_ip = pairs.groupBy("ip").agg(
        F.min("gap_seconds").alias("min_gap"),
        *[F.count_if(F.col("gap_seconds") <= t).alias(f"p{i}") for i, t in enumerate(thresholds)])
    totals = per_ip.agg(
        *[F.coalesce(F.sum(f"p{i}"), F.lit(0)).cast("bigint").alias(f"p{i}")
          for i in range(len(thresholds))],
        *[F.count_if(F.col("min_gap") <= t).alias(f"i{i}") for i, t in enumerate(thresholds)])
    stacked = ", ".join(f"{t}L, p{i}, i{i}" for i, t in enumerate(thresholds))
    return totals.selectExpr(
        f"stack({len(thresholds)}, {stacked}) AS (max_gap_seconds, n_pairs, n_ips)")


def login_bursts(raw: DataFrame, max_gap_seconds: int = SUSPICIOUS_GAP_SECONDS,
                 min_logins: int = 3, bucket_seconds: int = SECONDS_BUCKET) -> DataFrame:
    """Runs of LOGINs from one address, each within ``max_gap_seconds`` of the last.

    ``(ip, start_s, end_s, n_events, n_logins)`` for runs with at least
    ``min_logins`` distinct logins; events count once per ``event_id``.
    """
    events = dedup_events(login_events(clean_auth_log(raw)), "ip", "login", "epoch_s") \
        .select("ip", "login", "epoch_s")
    runs = run_starts(events, ["ip"], "epoch_s", ["login"], max_gap_seconds, bucket_seconds,
                      "start_s")
    stats = runs.groupBy("ip", "start_s").agg(
        F.max("epoch_s").alias("end_s"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("login").alias("n_logins"))
    return stats.where(F.col("n_logins") >= min_logins) \
        .select("ip", "start_s", "end_s", "n_events", "n_logins")


def login_sessions(raw: DataFrame, max_idle_seconds: int = 1800,
                   bucket_micros: int = MICROS_BUCKET) -> DataFrame:
    """Sessions per login split by more than ``max_idle_seconds`` of silence.

    ``(login, session_start, session_end, n_events, n_ips)``; gaps are measured
    to the microsecond and a gap of exactly the limit stays in the session.
    """
    events = dedup_events(clean_auth_log(raw), "login", "ts", "ip") \
        .where(F.col("login").isNotNull() & F.col("ts").isNotNull())
    # Only columns the run window uses travel (the address as a tie-break that
    # changes nothing), so both branches of the run pass share one shuffle.
    events = events.select("login", micros_since_epoch("ts").alias("ts_us"), "ip")
    runs = run_starts(events, ["login"], "ts_us", ["ip"], max_idle_seconds * 1_000_000,
                      bucket_micros, "start_us")
    stats = runs.groupBy("login", "start_us").agg(
        F.max("ts_us").alias("end_us"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("ip").alias("n_ips"))
    as_time = "timestampadd(MICROSECOND, {}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return stats.select("login", F.expr(as_time.format("start_us")).alias("session_start"),
                        F.expr(as_time.format("end_us")).alias("session_end"),
                        "n_events", "n_ips")


def session_summary_by_ip(raw: DataFrame, max_idle_seconds: int = 1800,
                          bucket_micros: int = MICROS_BUCKET) -> DataFrame:
    """Sessions per address split by more than ``max_idle_seconds`` of silence.

    ``(ip, session_start, session_end, n_events, n_logins)``; every action counts and
    ``n_logins`` is the number of different logins, 0 if all are NULL.
    """
    events = dedup_events(clean_auth_log(raw), "ip", "ts", "login") \
        .where(F.col("ip").isNotNull() & F.col("ts").isNotNull()) \
        .select("ip", micros_since_epoch("ts").alias("ts_us"), "login")
    runs = run_starts(events, ["ip"], "ts_us", ["login"], max_idle_seconds * 1_000_000, bucket_micros, "start_us")
    stats = runs.groupBy("ip", "start_us").agg(
        F.max("ts_us").alias("end_us"), F.count(F.lit(1)).alias("n_events"), F.count_distinct("login").alias("n_logins"))
    as_time = "timestampadd(MICROSECOND, {}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return stats.select("ip", F.expr(as_time.format("start_us")).alias("session_start"),
                        F.expr(as_time.format("end_us")).alias("session_end"), "n_events", "n_logins")


# The same results as DuckDB SQL over a view ``auth_log``; the tests compare the two.
_WS = r"[ \t\n\x0B\f\r]"


def _first_word_sql(c: str) -> str:
    return f"nullif(split_part(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), ' ', 1), '')"


_TS_TEXT = f"regexp_replace(ts, '^{_WS}+|{_WS}+$', '', 'g')"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
TS_SQL = f"CASE WHEN regexp_matches({_TS_TEXT}, '{_TS_RE}') THEN TRY_CAST({_TS_TEXT} AS TIMESTAMP) END"

CLEAN_AUTH_LOG_SQL = f"""
SELECT event_id, received_at, {_first_word_sql('ip')} AS ip, {_first_word_sql('action')} AS action,
       login, ts_parsed AS ts, floor(epoch_us(ts_parsed) / 1000000)::BIGINT AS epoch_s
FROM (SELECT *, {TS_SQL} AS ts_parsed FROM auth_log) a
"""

DEDUP_AUTH_LOG_SQL = "SELECT DISTINCT * FROM auth_log"

_CLEAN_DEDUP = f"SELECT DISTINCT * FROM ({CLEAN_AUTH_LOG_SQL}) c"

AUTH_LOG_REJECTS_SQL = f"""
SELECT DISTINCT event_id, CASE WHEN ip IS NULL THEN 'ip' ELSE 'ts' END AS reason, raw_ts
FROM (SELECT event_id, {_first_word_sql('ip')} AS ip, {TS_SQL} AS ts_parsed, ts AS raw_ts
      FROM auth_log) a
WHERE ip IS NULL OR ts_parsed IS NULL
"""

_PAIRS = (f"SELECT DISTINCT {_first_word_sql('ip')} AS ip, login FROM auth_log "
          f"WHERE {_first_word_sql('ip')} IS NOT NULL AND login IS NOT NULL")

LOGINS_PER_IP_SQL = f"""
SELECT ip, list_sort(list(login)) AS logins, count(*)::BIGINT AS n_logins
FROM ({_PAIRS}) p GROUP BY ip
"""

DISTINCT_LOGIN_COUNT_PER_IP_SQL = f"""
SELECT ip, count(*)::BIGINT AS n_logins FROM ({_PAIRS}) p GROUP BY ip
"""

TOP_IPS_BY_LOGINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_logins DESC, ip) AS INTEGER) AS rank, ip, n_logins
FROM ({DISTINCT_LOGIN_COUNT_PER_IP_SQL}) d ORDER BY n_logins DESC, ip LIMIT 100
"""

IPS_PER_LOGIN_SQL = f"""
SELECT login, list_sort(list(ip)) AS ips, count(*)::BIGINT AS n_ips
FROM ({_PAIRS}) p GROUP BY login
"""

MOST_FREQUENT_LOGIN_PER_IP_SQL = f"""
SELECT ip, login, n_events FROM (
  SELECT ip, login, count(*)::BIGINT AS n_events,
         row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, login) AS r
  FROM ({_CLEAN_DEDUP}) e WHERE ip IS NOT NULL AND login IS NOT NULL
  GROUP BY ip, login) x
WHERE r = 1
"""

LOGIN_ACTIVITY_BY_ACCOUNT_SQL = f"""
SELECT login, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE action = 'LOGIN')::BIGINT AS n_login,
       count(*) FILTER (WHERE action = 'FAILED_LOGIN')::BIGINT AS n_failed,
       min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ip)::BIGINT AS n_ips
FROM ({_CLEAN_DEDUP}) e WHERE login IS NOT NULL GROUP BY login
"""

HOURLY_LOGINS_PER_IP_SQL = f"""
SELECT ip, date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS n_events,
       count(DISTINCT login)::BIGINT AS n_logins
FROM ({_CLEAN_DEDUP}) e
WHERE action = 'LOGIN' AND ip IS NOT NULL AND login IS NOT NULL AND ts IS NOT NULL
GROUP BY ip, date_trunc('hour', ts)
"""

FAILED_LOGINS_BY_IP_SQL = f"""
SELECT ip, n_failed, n_login,
       CASE WHEN n_failed + n_login > 0 THEN n_failed / (n_failed + n_login) END AS failure_ratio
FROM (SELECT ip, count(*) FILTER (WHERE action = 'FAILED_LOGIN')::BIGINT AS n_failed,
             count(*) FILTER (WHERE action = 'LOGIN')::BIGINT AS n_login
      FROM ({_CLEAN_DEDUP}) e WHERE ip IS NOT NULL GROUP BY ip) c
"""

LATE_ARRIVALS_SQL = f"""
SELECT event_id, ip, login, ts, received_at,
       floor((epoch_us(received_at) - epoch_us(ts)) / 1000000)::BIGINT AS delay_seconds
FROM ({_CLEAN_DEDUP}) e
WHERE ts IS NOT NULL AND floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) > 300
"""

EVENT_GAPS_SQL = f"""
SELECT ip, action, login, epoch_s,
       lag(login) OVER w AS prev_login, epoch_s - lag(epoch_s) OVER w AS gap_seconds
FROM ({CLEAN_AUTH_LOG_SQL}) c
WHERE ip IS NOT NULL AND action IS NOT NULL AND login IS NOT NULL AND epoch_s IS NOT NULL
WINDOW w AS (PARTITION BY ip, action ORDER BY epoch_s, login)
"""

_ADJACENT = f"""
SELECT ip, lag(login) OVER w AS prev_login, login, epoch_s,
       epoch_s - lag(epoch_s) OVER w AS gap_seconds
FROM ({CLEAN_AUTH_LOG_SQL}) c
WHERE action = 'LOGIN' AND ip IS NOT NULL AND login IS NOT NULL AND epoch_s IS NOT NULL
WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, login)
"""

SUSPICIOUS_LOGINS_SQL = f"""
SELECT * FROM ({_ADJACENT}) a WHERE prev_login <> login AND gap_seconds <= 2
"""

GAP_HISTOGRAM_SQL = f"""
SELECT gap_seconds, count(*)::BIGINT AS n_pairs FROM ({_ADJACENT}) a
WHERE prev_login <> login AND gap_seconds <= 3600 GROUP BY gap_seconds
"""

SUSPICIOUS_PAIRS_BY_THRESHOLD_SQL = f"""
SELECT t.max_gap_seconds::BIGINT AS max_gap_seconds,
       count(a.ip)::BIGINT AS n_pairs, count(DISTINCT a.ip)::BIGINT AS n_ips
FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 600]) AS max_gap_seconds) t
LEFT JOIN (SELECT * FROM ({_ADJACENT}) x WHERE prev_login <> login) a
  ON a.gap_seconds <= t.max_gap_seconds
GROUP BY t.max_gap_seconds
"""

LOGIN_BURSTS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, ip, login, epoch_s FROM ({CLEAN_AUTH_LOG_SQL}) c
           WHERE action = 'LOGIN' AND ip IS NOT NULL AND login IS NOT NULL
             AND epoch_s IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(epoch_s) OVER w IS NULL OR epoch_s - lag(epoch_s) OVER w > 2
                     THEN 1 ELSE 0 END AS is_start
      FROM e WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, login)),
r AS (SELECT *, sum(is_start) OVER (PARTITION BY ip ORDER BY epoch_s, login
                                    ROWS UNBOUNDED PRECEDING) AS run_no FROM m)
SELECT ip, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*)::BIGINT AS n_events,
       count(DISTINCT login)::BIGINT AS n_logins
FROM r GROUP BY ip, run_no HAVING count(DISTINCT login) >= 3
"""

LOGIN_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_CLEAN_DEDUP}) c WHERE login IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS is_start
      FROM e WINDOW w AS (PARTITION BY login ORDER BY ts, event_id)),
r AS (SELECT *, sum(is_start) OVER (PARTITION BY login ORDER BY ts, event_id
                                    ROWS UNBOUNDED PRECEDING) AS session_no FROM m)
SELECT login, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_events,
       count(DISTINCT ip)::BIGINT AS n_ips
FROM r GROUP BY login, session_no
"""
