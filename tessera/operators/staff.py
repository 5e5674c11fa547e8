"""Staff and department jobs: cleaning, the roster join and data-quality views.

Department ids are opaque text compared exactly (case and white space
matter).  An id listed on several rows resolves to its greatest non-empty name
(:func:`clean_departments`), so a join on ids can never multiply staff lines.

Join strategy is left to Spark: the department list is small, so the planner
(or AQE at runtime, from measured sizes) broadcasts it; were it large, the
same plan falls back to a sort-merge join with AQE skew splitting for the big
departments.  Where a join only needs to know whether a key exists, the
other side is first reduced to its distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.auth import LOGIN, clean_auth_log, dedup_events, suspicious_logins


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def clean_staff(staff: DataFrame) -> DataFrame:
    """Staff lines naming both a person and a department: ``(user_id, user_name, dept_id)``."""
    return staff.where(_present("user_name") & _present("dept_id")) \
        .select("user_id", "user_name", "dept_id")


def clean_departments(departments: DataFrame) -> DataFrame:
    """One row per id: ``(dept_id, dept_name, n_rows)``, the greatest non-empty name."""
    return departments.groupBy("dept_id").agg(
        F.max(F.when(_present("dept_name"), F.col("dept_name"))).alias("dept_name"),
        F.count(F.lit(1)).alias("n_rows"))


def named_departments(departments: DataFrame) -> DataFrame:
    """Resolved departments that have a name: ``(dept_id, dept_name)``."""
    return clean_departments(departments).where(F.col("dept_name").isNotNull()) \
        .select("dept_id", "dept_name")


def user_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff lines joined to their department: ``(dept_id, dept_name, user_name)``."""
    joined = clean_staff(staff).join(named_departments(departments), "dept_id")
    return joined.select("dept_id", "dept_name", "user_name")


def department_roster(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``(dept_id, dept_name, members)`` with members sorted, duplicates kept.

    Members are collected per task before the shuffle (partial aggregation).
    The list of one department is one value by definition; use
    :func:`department_headcount` when only sizes are needed.
    """
    return user_departments(staff, departments).groupBy("dept_id", "dept_name").agg(
        F.sort_array(F.collect_list("user_name")).alias("members"))


def department_headcount(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``(dept_id, dept_name, n_people, n_lines)`` for every named department.

    Staff lines are counted per id first, so only one row per id meets the
    department list.
    """
    counts = clean_staff(staff).groupBy("dept_id").agg(
        F.count_distinct("user_id").alias("n_people"), F.count(F.lit(1)).alias("n_lines"))
    joined = named_departments(departments).join(counts, "dept_id", "left")
    return joined.select("dept_id", "dept_name",
                         F.coalesce("n_people", F.lit(0)).alias("n_people"),
                         F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def orphan_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff whose department id matches no listed id: ``(user_id, dept_id)``."""
    ids = departments.select("dept_id").distinct()
    orphans = staff.where(_present("dept_id")).join(ids, "dept_id", "left_anti")
    # A repeated staff line repeats the whole row, so distinct rows are distinct people.
    return orphans.select("user_id", "dept_id").distinct()


def conflicting_department_ids(departments: DataFrame) -> DataFrame:
    """Ids listed with two or more different names (NULL counts as a name).

    ``(dept_id, names, n_rows)`` with the distinct non-null names sorted.
    """
    stats = departments.groupBy("dept_id").agg(
        F.sort_array(F.collect_set("dept_name")).alias("names"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dept_name").isNull()).alias("n_null"))
    n_values = F.size("names") + F.when(F.col("n_null") > 0, 1).otherwise(0)
    return stats.where(n_values >= 2).select("dept_id", "names", "n_rows")


def empty_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Resolved departments no clean staff line refers to: ``(dept_id, dept_name)``."""
    used = clean_staff(staff).select("dept_id").distinct()
    return clean_departments(departments).join(used, "dept_id", "left_anti") \
        .select("dept_id", "dept_name")


def _login_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    pairs = staff.select("login", "dept_id").distinct()
    return pairs.join(named_departments(departments), "dept_id")


def department_login_activity(auth_raw: DataFrame, staff: DataFrame,
                              departments: DataFrame, action: str = LOGIN) -> DataFrame:
    """``(dept_id, dept_name, n_events, n_accounts)`` of one action's events per department.

    Events are counted per login before the join, so the log never meets the
    staff list row by row; a busy service account becomes one row.
    """
    events = dedup_events(clean_auth_log(auth_raw), "action", "login") \
        .where((F.col("action") == action) & F.col("login").isNotNull())
    per_login = events.groupBy("login").agg(F.count(F.lit(1)).alias("n"))
    joined = per_login.join(_login_departments(staff, departments), "login")
    return joined.groupBy("dept_id", "dept_name").agg(
        F.sum("n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_accounts"))


def department_failed_logins(auth_raw: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``(dept_id, dept_name, n_failed, n_accounts)``: failed logins and the accounts they hit."""
    return department_login_activity(auth_raw, staff, departments, "FAILED_LOGIN") \
        .withColumnRenamed("n_events", "n_failed")


def suspicious_logins_by_department(auth_raw: DataFrame, staff: DataFrame,
                                    departments: DataFrame) -> DataFrame:
    """``(dept_id, dept_name, n_pairs, n_ips)`` keyed by the second login's department."""
    per_login_ip = suspicious_logins(auth_raw).groupBy("login", "ip") \
        .agg(F.count(F.lit(1)).alias("n"))
    joined = per_login_ip.join(_login_departments(staff, departments), "login")
    return joined.groupBy("dept_id", "dept_name").agg(
        F.sum("n").cast("bigint").alias("n_pairs"), F.count_distinct("ip").alias("n_ips"))


def inactive_staff(staff: DataFrame, auth_raw: DataFrame) -> DataFrame:
    """Staff whose login never appears in the log: ``(user_id, login)``."""
    seen = auth_raw.where(F.col("login").isNotNull()).select("login").distinct()
    return staff.join(seen, "login", "left_anti").select("user_id", "login").distinct()


# The same results as DuckDB SQL over views ``staff``, ``departments`` and ``auth_log``;
# the tests compare the two.
CLEAN_STAFF_SQL = """
SELECT user_id, user_name, dept_id FROM staff
WHERE user_name IS NOT NULL AND user_name <> '' AND dept_id IS NOT NULL AND dept_id <> ''
"""

CLEAN_DEPARTMENTS_SQL = """
SELECT dept_id, max(CASE WHEN dept_name <> '' THEN dept_name END) AS dept_name,
       count(*)::BIGINT AS n_rows
FROM departments GROUP BY dept_id
"""

_NAMED = f"SELECT dept_id, dept_name FROM ({CLEAN_DEPARTMENTS_SQL}) d WHERE dept_name IS NOT NULL"

USER_DEPARTMENTS_SQL = f"""
SELECT s.dept_id, d.dept_name, s.user_name
FROM ({CLEAN_STAFF_SQL}) s JOIN ({_NAMED}) d ON s.dept_id = d.dept_id
"""

DEPARTMENT_ROSTER_SQL = f"""
SELECT dept_id, dept_name, list_sort(list(user_name)) AS members
FROM ({USER_DEPARTMENTS_SQL}) u GROUP BY dept_id, dept_name
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT d.dept_id, d.dept_name, count(DISTINCT s.user_id)::BIGINT AS n_people,
       count(s.user_id)::BIGINT AS n_lines
FROM ({_NAMED}) d LEFT JOIN ({CLEAN_STAFF_SQL}) s ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

ORPHAN_STAFF_SQL = """
SELECT DISTINCT user_id, dept_id FROM staff
WHERE dept_id IS NOT NULL AND dept_id <> ''
  AND dept_id NOT IN (SELECT dept_id FROM departments)
"""

CONFLICTING_DEPARTMENT_IDS_SQL = """
SELECT dept_id, list_sort(list(DISTINCT dept_name) FILTER (WHERE dept_name IS NOT NULL)) AS names,
       count(*)::BIGINT AS n_rows
FROM departments GROUP BY dept_id
HAVING count(DISTINCT dept_name) + max(CASE WHEN dept_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

EMPTY_DEPARTMENTS_SQL = f"""
SELECT dept_id, dept_name FROM ({CLEAN_DEPARTMENTS_SQL}) d
WHERE dept_id NOT IN (SELECT dept_id FROM ({CLEAN_STAFF_SQL}) s)
"""

INACTIVE_STAFF_SQL = """
SELECT DISTINCT user_id, login FROM staff
WHERE login NOT IN (SELECT login FROM auth_log WHERE login IS NOT NULL)
"""


def _department_activity_sql(clean_auth_sql: str) -> str:
    return f"""
SELECT d.dept_id, d.dept_name, count(*)::BIGINT AS n_events,
       count(DISTINCT e.login)::BIGINT AS n_accounts
FROM (SELECT DISTINCT * FROM ({clean_auth_sql}) c WHERE action = 'LOGIN' AND login IS NOT NULL) e
JOIN (SELECT DISTINCT login, dept_id FROM staff) p ON p.login = e.login
JOIN ({_NAMED}) d ON d.dept_id = p.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def _suspicious_by_department_sql(suspicious_sql: str) -> str:
    return f"""
SELECT d.dept_id, d.dept_name, count(*)::BIGINT AS n_pairs, count(DISTINCT s.ip)::BIGINT AS n_ips
FROM ({suspicious_sql}) s
JOIN (SELECT DISTINCT login, dept_id FROM staff) p ON p.login = s.login
JOIN ({_NAMED}) d ON d.dept_id = p.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def _auth_sql():
    from tessera.operators import auth
    return auth.CLEAN_AUTH_LOG_SQL, auth.SUSPICIOUS_LOGINS_SQL


DEPARTMENT_LOGIN_ACTIVITY_SQL = _department_activity_sql(_auth_sql()[0])
SUSPICIOUS_LOGINS_BY_DEPARTMENT_SQL = _suspicious_by_department_sql(_auth_sql()[1])
