"""Sales record jobs: typing, quarantine, price averages and payment-type modes.

Inputs are raw ``purchases`` rows: text fields as delivered, with thousands
commas, stray white space and bad values left in.  :func:`clean_sales` types
them once; every other operator starts from its output or from the raw table.

Values such as country and payment type are compared exactly as stored, so
``Visa`` and `` Visa`` are different types.  All aggregates here are ordinary
grouped aggregates that Spark combines map-side, so a country holding a third
of all rows is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import day_label, price_to_long, sale_date
from tessera.operators.grouping import most_frequent, share_within, top_k, value_counts


def clean_sales(purchases: DataFrame) -> DataFrame:
    """``(line_id, country, day, payment_type, price)``, one row per record."""
    return purchases.select(
        "line_id", "country", day_label("transaction_date").alias("day"), "payment_type",
        price_to_long("price").alias("price"))


def sales_rejects(purchases: DataFrame) -> DataFrame:
    """Records the price averages cannot use: ``(line_id, reason, raw_price)``.

    ``reason`` is ``price`` for an unusable price, else ``country`` for a
    missing country, else ``date`` for a missing sale time.
    """
    price = price_to_long("price")
    reason = (F.when(price.isNull(), F.lit("price"))
              .when(F.col("country").isNull(), F.lit("country"))
              .when(F.col("transaction_date").isNull(), F.lit("date")))
    return purchases.select("line_id", reason.alias("reason"), F.col("price").alias("raw_price")) \
        .where(F.col("reason").isNotNull())


def avg_price_by_country_day(purchases: DataFrame) -> DataFrame:
    """Mean price per country and day label (``1/2`` merges every year)."""
    sales = clean_sales(purchases).where(
        F.col("country").isNotNull() & F.col("day").isNotNull() & F.col("price").isNotNull())
    return sales.groupBy("country", "day").agg(F.avg("price").alias("avg_price"))


def payment_type_counts(purchases: DataFrame) -> DataFrame:
    """``(country, payment_type, n)``: sales per country and payment type."""
    return value_counts(purchases, ["country"], "payment_type")


def top_payment_type(purchases: DataFrame) -> DataFrame:
    """Each country's most frequent payment type and its count (ties: smallest type)."""
    return most_frequent(payment_type_counts(purchases), ["country"], "payment_type")


def payment_type_share(purchases: DataFrame) -> DataFrame:
    """``(country, payment_type, n, country_total, share)``."""
    return share_within(payment_type_counts(purchases), ["country"],
                        total_col="country_total").select(
        "country", "payment_type", "n", "country_total", "share")


def most_frequent_product_by_country(purchases: DataFrame) -> DataFrame:
    """Each country's best-selling product by number of sales (ties: smallest)."""
    return most_frequent(value_counts(purchases, ["country"], "product"), ["country"], "product")


def avg_price_by_country_date(purchases: DataFrame) -> DataFrame:
    """Mean price per country and calendar date, years kept apart."""
    sales = purchases.select("country", sale_date("transaction_date").alias("sale_date"),
                             price_to_long("price").alias("price"))
    sales = sales.where(F.col("country").isNotNull() & F.col("sale_date").isNotNull()
                        & F.col("price").isNotNull())
    return sales.groupBy("country", "sale_date").agg(F.avg("price").alias("avg_price"))


def _with_price(purchases: DataFrame, key: str) -> DataFrame:
    sales = purchases.select(key, price_to_long("price").alias("price"))
    return sales.where(F.col(key).isNotNull() & F.col("price").isNotNull())


def avg_price_by_country(purchases: DataFrame) -> DataFrame:
    """``(country, n_sales, avg_price)`` over all days."""
    return _with_price(purchases, "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("avg_price"))


def avg_price_by_payment_type(purchases: DataFrame) -> DataFrame:
    """``(payment_type, n_sales, avg_price)`` over all countries."""
    return _with_price(purchases, "payment_type").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("avg_price"))


def price_summary_by_country(purchases: DataFrame) -> DataFrame:
    """Count, total, minimum, maximum and mean price per country."""
    summary = _with_price(purchases, "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("total_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return summary.withColumn("avg_price", F.col("total_price") / F.col("n_sales"))


def monthly_revenue_by_country(purchases: DataFrame) -> DataFrame:
    """``(country, month, n_sales, revenue)`` with ``month`` the first day of the month."""
    sales = purchases.select("country", sale_date("transaction_date").alias("sale_date"),
                             price_to_long("price").alias("price"))
    sales = sales.where(F.col("country").isNotNull() & F.col("sale_date").isNotNull()
                        & F.col("price").isNotNull())
    return sales.groupBy("country", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("revenue"))


def product_revenue_by_month(purchases: DataFrame) -> DataFrame:
    """``(product, month, n_sales, revenue)``: the plan mix over time.

    Products compare as stored; rows without a product, a date or a price are left out.
    """
    sales = purchases.select("product", F.trunc(sale_date("transaction_date"), "month").alias("month"),
                             price_to_long("price").alias("price")).dropna()
    return sales.groupBy("product", "month").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("revenue"))


def top_countries_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest total price, ``(rank, country, total_price)``."""
    ranked = top_k(price_summary_by_country(purchases),
                   [F.desc("total_price"), F.asc("country")], k)
    return ranked.select("rank", "country", "total_price")


def price_quantiles_by_country(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per country.

    ``percentile_approx`` keeps a bounded-size summary per country, merged
    map-side; its rank error is at most ``n / accuracy``.
    """
    q = _with_price(purchases, "country").groupBy("country").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def duplicate_sales(purchases: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Groups of records equal in every column but ``line_id``.

    NULLs count as equal, and so do 0.0 and -0.0.  Records are grouped by the SHA-256 of
    their other columns, each written with its length so that no two records read
    alike: one scan, and only digests and line ids move.  Each group keeps its sorted
    line ids.
    """
    def written(field) -> Column:
        value = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))

    record = F.concat(*[written(f) for f in purchases.schema.fields if f.name != id_col])
    groups = purchases.groupBy(F.sha2(record, 256).alias("digest")).agg(
        F.sort_array(F.collect_list(id_col)).alias("line_ids"), F.count(F.lit(1)).alias("n_rows"))
    return groups.where(F.col("n_rows") >= 2).select(
        F.col("line_ids")[0].alias("first_line_id"), "line_ids", "n_rows")


def price_summary_by_level(purchases: DataFrame) -> DataFrame:
    """Number, total and mean price of sales for every subset of country, payment type and month.

    ``(level, country, payment_type, month, n_sales, total_price, avg_price)``: ``level`` names the
    subset, ``all`` for none; columns outside it are NULL, and within it NULL is the group of
    sales without the value.  One pass: every task adds up its own cells at all eight levels before
    the shuffle.
    """
    names = ["country", "payment_type", "month"]
    priced = purchases.select(
        "country", "payment_type", F.trunc(sale_date("transaction_date"), "month").alias("month"),
        price_to_long("price").alias("price")).where(F.col("price").isNotNull())
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in names])
    return priced.cube(*names).agg(
        level.alias("level"), F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("total_price"),
        F.avg("price").alias("avg_price")) \
        .select(F.coalesce(F.nullif("level", F.lit("")), F.lit("all")).alias("level"), *names,
                "n_sales", "total_price", "avg_price")


def revenue_by_signup_cohort(purchases: DataFrame) -> DataFrame:
    """``(cohort_month, months_since_signup, n_sales, revenue)``: how long customers keep buying.

    A cohort is the month in which accounts were created; months are counted by the calendar and are
    negative for sales before the account.
    """
    sales = purchases.select(
        price_to_long("price").alias("price"), sale_date("transaction_date").alias("sold"),
        sale_date("account_created").alias("joined")).dropna()
    months = (F.year("sold") - F.year("joined")) * 12 + F.month("sold") - F.month("joined")
    return sales.groupBy(F.trunc("joined", "month").alias("cohort_month"), months.alias("months_since_signup")) \
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("revenue"))


def unusual_sales_days(purchases: DataFrame, days: int = 28, spreads: int = 3) -> DataFrame:
    """Dates on which a country's revenue departs from that of the ``days`` dates before by more than
    ``spreads`` standard deviations: ``(country, sale_date, revenue, usual_revenue, spread)``.

    Dates without sales count as 0.  After the sums per date, a country has one row per calendar day, so its
    window is small whatever it sells.  The test compares squares of whole numbers, so
    rounding never decides it; a day's revenue beyond 10**17 would overflow them and fails the job.
    """
    sales = purchases.select("country", sale_date("transaction_date").alias("sale_date"),
                             price_to_long("price").alias("price")).dropna()
    daily = sales.groupBy("country", "sale_date").agg(F.sum("price").alias("revenue"))
    calendar = daily.groupBy("country").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")) \
        .select("country", "first", F.explode(F.sequence("first", "last")).alias("sale_date"))
    filled = calendar.join(daily, ["country", "sale_date"], "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    before = Window.partitionBy("country").orderBy("sale_date").rowsBetween(-days, -1)
    exact = F.col("revenue").cast("decimal(38,0)")
    total, squares = F.sum("revenue").over(before), F.sum((exact * exact).cast("decimal(38,0)")).over(before)
    judged = filled.select("country", "sale_date", "first", "revenue", total.alias("total"),
                           squares.cast("decimal(38,0)").alias("squares"))
    whole = lambda c: c.cast("decimal(38,0)")
    gap = whole(F.col("revenue") * days - F.col("total"))
    variance = whole(F.col("squares") * days - whole(whole(F.col("total")) * whole(F.col("total"))))
    return judged.where(F.col("sale_date") >= F.date_add("first", days)) \
        .where(whole(gap * gap) > whole(variance * (spreads * spreads))) \
        .select("country", "sale_date", "revenue", (F.col("total") / days).alias("usual_revenue"),
                (F.sqrt(variance.cast("double")) / days).alias("spread"))


# The same results as DuckDB SQL over a view ``purchases``; the tests compare the two.
_WS = r"[ \t\n\x0B\f\r]"
_PRICE_TEXT = f"regexp_replace(replace(price, ',', ''), '^{_WS}+|{_WS}+$', '', 'g')"
PRICE_SQL = (f"CASE WHEN regexp_matches({_PRICE_TEXT}, '^[+-]?[0-9]+$') "
             f"THEN TRY_CAST({_PRICE_TEXT} AS BIGINT) END")
DAY_SQL = ("coalesce(regexp_extract_all(transaction_date, '([0-9]+/[0-9]+)', 1)[-1], "
           "transaction_date)")
_SALE_TEXT = f"regexp_replace(transaction_date, '^{_WS}+|{_WS}+$', '', 'g')"
_SALE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"
SALE_DATE_SQL = (
    f"CASE WHEN regexp_matches({_SALE_TEXT}, '{_SALE_RE}') "
    f"AND CAST(regexp_extract({_SALE_TEXT}, '{_SALE_RE}', 4) AS INTEGER) <= 23 "
    f"THEN TRY_CAST(printf('20%s-%s-%s', regexp_extract({_SALE_TEXT}, '{_SALE_RE}', 3), "
    f"lpad(regexp_extract({_SALE_TEXT}, '{_SALE_RE}', 1), 2, '0'), "
    f"lpad(regexp_extract({_SALE_TEXT}, '{_SALE_RE}', 2), 2, '0')) AS DATE) END")

CLEAN_SALES_SQL = f"""
SELECT line_id, country, {DAY_SQL} AS day, payment_type, {PRICE_SQL} AS price FROM purchases
"""

SALES_REJECTS_SQL = f"""
SELECT line_id,
       CASE WHEN ({PRICE_SQL}) IS NULL THEN 'price' WHEN country IS NULL THEN 'country'
            ELSE 'date' END AS reason,
       price AS raw_price
FROM purchases
WHERE ({PRICE_SQL}) IS NULL OR country IS NULL OR transaction_date IS NULL
"""

AVG_PRICE_BY_COUNTRY_DAY_SQL = f"""
SELECT country, day, avg(price) AS avg_price FROM ({CLEAN_SALES_SQL}) s
WHERE country IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
GROUP BY country, day
"""

PAYMENT_TYPE_COUNTS_SQL = """
SELECT country, payment_type, count(*)::BIGINT AS n FROM purchases
WHERE country IS NOT NULL AND payment_type IS NOT NULL
GROUP BY country, payment_type
"""

TOP_PAYMENT_TYPE_SQL = f"""
SELECT country, payment_type, n FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, payment_type) AS r
  FROM ({PAYMENT_TYPE_COUNTS_SQL}) c) x
WHERE r = 1
"""

PAYMENT_TYPE_SHARE_SQL = f"""
SELECT country, payment_type, n, (sum(n) OVER (PARTITION BY country))::BIGINT AS country_total,
       n / sum(n) OVER (PARTITION BY country) AS share
FROM ({PAYMENT_TYPE_COUNTS_SQL}) c
"""

MOST_FREQUENT_PRODUCT_BY_COUNTRY_SQL = """
SELECT country, product, n FROM (
  SELECT country, product, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, product) AS r
  FROM purchases WHERE country IS NOT NULL AND product IS NOT NULL
  GROUP BY country, product) x
WHERE r = 1
"""

AVG_PRICE_BY_COUNTRY_DATE_SQL = f"""
SELECT country, sale_date, avg(price) AS avg_price FROM (
  SELECT country, {SALE_DATE_SQL} AS sale_date, {PRICE_SQL} AS price FROM purchases) s
WHERE country IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL
GROUP BY country, sale_date
"""

AVG_PRICE_BY_COUNTRY_SQL = f"""
SELECT country, count(*)::BIGINT AS n_sales, avg(price) AS avg_price FROM (
  SELECT country, {PRICE_SQL} AS price FROM purchases) s
WHERE country IS NOT NULL AND price IS NOT NULL
GROUP BY country
"""

AVG_PRICE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*)::BIGINT AS n_sales, avg(price) AS avg_price FROM (
  SELECT payment_type, {PRICE_SQL} AS price FROM purchases) s
WHERE payment_type IS NOT NULL AND price IS NOT NULL
GROUP BY payment_type
"""

PRICE_SUMMARY_BY_COUNTRY_SQL = f"""
SELECT country, count(*)::BIGINT AS n_sales, sum(price)::BIGINT AS total_price,
       min(price) AS min_price, max(price) AS max_price, sum(price) / count(*) AS avg_price
FROM (SELECT country, {PRICE_SQL} AS price FROM purchases) s
WHERE country IS NOT NULL AND price IS NOT NULL
GROUP BY country
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, date_trunc('month', sale_date)::DATE AS month, count(*)::BIGINT AS n_sales,
       sum(price)::BIGINT AS revenue
FROM (SELECT country, {SALE_DATE_SQL} AS sale_date, {PRICE_SQL} AS price FROM purchases) s
WHERE country IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL
GROUP BY country, date_trunc('month', sale_date)
"""

TOP_COUNTRIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_price DESC, country) AS INTEGER) AS rank,
       country, total_price
FROM ({PRICE_SUMMARY_BY_COUNTRY_SQL}) p
ORDER BY total_price DESC, country
LIMIT 10
"""

DUPLICATE_SALES_SQL = """
SELECT min(line_id) AS first_line_id, list_sort(list(line_id)) AS line_ids,
       count(*)::BIGINT AS n_rows
FROM purchases
GROUP BY transaction_date, product, price, payment_type, buyer_name, city, state, country,
         account_created, last_login, latitude, longitude
HAVING count(*) >= 2
"""

PRICE_SUMMARY_BY_LEVEL_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', CASE grouping(country) WHEN 0 THEN 'country' END,
                                 CASE grouping(payment_type) WHEN 0 THEN 'payment_type' END,
                                 CASE grouping(month) WHEN 0 THEN 'month' END), ''), 'all') AS level,
       country, payment_type, month, count(*)::BIGINT AS n_sales, sum(p)::BIGINT AS total_price, sum(p) / count(*) AS avg_price
FROM (SELECT country, payment_type, date_trunc('month', {SALE_DATE_SQL})::DATE AS month, {PRICE_SQL} AS p FROM purchases) s
WHERE p IS NOT NULL
GROUP BY CUBE (country, payment_type, month)
"""

_JOINED_SQL = SALE_DATE_SQL.replace("transaction_date", "account_created")

REVENUE_BY_SIGNUP_COHORT_SQL = f"""
SELECT date_trunc('month', joined)::DATE AS cohort_month,
       date_diff('month', date_trunc('month', joined), date_trunc('month', sold))::INTEGER AS months_since_signup,
       count(*)::BIGINT AS n_sales, sum(p)::BIGINT AS revenue
FROM (SELECT {SALE_DATE_SQL} AS sold, {_JOINED_SQL} AS joined, {PRICE_SQL} AS p FROM purchases) s
WHERE sold IS NOT NULL AND joined IS NOT NULL AND p IS NOT NULL
GROUP BY ALL
"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH d AS (SELECT country, sold, sum(p)::HUGEINT AS revenue
           FROM (SELECT country, {SALE_DATE_SQL} AS sold, {PRICE_SQL} AS p FROM purchases) s
           WHERE country IS NOT NULL AND sold IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
     c AS (SELECT country, lo, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day
           FROM (SELECT country, min(sold) AS lo, max(sold) AS hi FROM d GROUP BY country) r),
     f AS (SELECT c.country, c.day, c.lo, coalesce(d.revenue, 0)::HUGEINT AS revenue
           FROM c LEFT JOIN d ON d.country = c.country AND d.sold = c.day),
     w AS (SELECT f.*, sum(revenue) OVER b AS s, sum(revenue * revenue) OVER b AS q
           FROM f WINDOW b AS (PARTITION BY country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT country, day AS sale_date, revenue::BIGINT AS revenue, s / 28 AS usual_revenue, sqrt((28 * q - s * s)::DOUBLE) / 28 AS spread
FROM w WHERE day >= lo + INTERVAL 28 DAY AND (28 * revenue - s) * (28 * revenue - s) > 9 * (28 * q - s * s)
"""
