"""Text layout of numbers in report lines.

Report lines print a double the way Java prints one: the shortest decimal
digits that read back as the same double, at least one digit after the point,
plain notation for magnitudes in [0.001, 10^7) and ``d.dddE<exp>`` outside it
(``0.25``, ``4800.0``, ``1.0E-4``, ``1.2E7``).

Spark's own cast to string uses the JDK's ``Double.toString``, which on
JDK 17 sometimes prints more digits than needed (``1.0E23`` comes out as
``9.999999999999999E22``).  Such values are detected with one format call and
their digits found with built-in expressions only: the shortest precision
``p`` whose ``%.{p-1}e`` rendering parses back to the same value.
Round-tripping is monotone in ``p``, so a binary search over 1..17 costs
about five format calls per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sci(x: Column, p: int) -> Column:
    return F.format_string(f"%.{p - 1}e", x)


def _round_trips(x: Column, p: int) -> Column:
    return _sci(x, p).try_cast("double") == x


def _shortest_sci(x: Column, lo: int = 1, hi: int = 17) -> Column:
    if lo == hi:
        return _sci(x, lo)
    mid = (lo + hi) // 2
    return F.when(_round_trips(x, mid), _shortest_sci(x, lo, mid)) \
        .otherwise(_shortest_sci(x, mid + 1, hi))


def shortest_scientific(c: Column | str) -> Column:
    """``%e`` text of ``|c|`` with the fewest digits that round-trip."""
    x = F.col(c) if isinstance(c, str) else c
    return _shortest_sci(F.abs(x))


def java_layout(x: Column, sci: Column) -> Column:
    """Lay out the digits of ``sci`` (from :func:`shortest_scientific`) like Java."""
    ax = F.abs(x)
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_part = F.when(n > exponent + 1, F.substring(digits, F.lit(1), exponent + 1)) \
        .otherwise(F.rpad(digits, exponent + 1, "0"))
    frac_part = F.when(n > exponent + 1, F.substring(digits, exponent + 2, F.lit(400))) \
        .otherwise(F.lit("0"))
    plain_pos = F.concat(int_part, F.lit("."), frac_part)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_pos).otherwise(plain_neg)
    tail = F.substring(digits, F.lit(2), F.lit(400))
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."),
                          F.when(tail == "", F.lit("0")).otherwise(tail),
                          F.lit("E"), exponent.cast("string"))
    body = F.when((ax >= F.lit(1e-3)) & (ax < F.lit(1e7)), plain).otherwise(scientific)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    signed_zero = F.when(x.cast("string").startswith("-"), F.lit("-0.0")) \
        .otherwise(F.lit("0.0"))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(x == 0, signed_zero)
            .otherwise(F.concat(sign, body)))


def _one_digit_fewer_round_trips(x: Column, java_text: Column) -> Column:
    """Whether ``x`` also reads back from one significant digit fewer than ``java_text``."""
    mantissa = F.regexp_replace(F.substring_index(java_text, "E", 1), "[-.]", "")
    k = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))
    ax = F.abs(x)
    shorter = F.when(k == 2, _round_trips(ax, 1))
    for digits in range(3, 21):
        shorter = shorter.when(k == digits, _round_trips(ax, digits - 1))
    finite = ~F.isnan(x) & (ax != F.lit(float("inf")))
    return finite & F.coalesce(shorter, F.lit(False))


def with_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target``: the double column ``source`` as Java prints it.

    Fast path: Spark's cast to string is the JDK's ``Double.toString``; when
    one digit fewer does not round-trip, that text already has the fewest
    digits (round-tripping is monotone in the digit count) and is used as is.
    Only the rare values the JDK prints too long go through the digit search.
    Each step is its own projection, so the search runs once per value and
    only where needed.
    """
    java, short, sci = f"__{target}_java", f"__{target}_short", f"__{target}_sci"
    x = F.col(source)
    return (df.withColumn(java, x.cast("string"))
              .withColumn(short, _one_digit_fewer_round_trips(x, F.col(java)))
              .withColumn(sci, F.when(F.col(short), shortest_scientific(source)))
              .withColumn(target, F.when(F.col(short), java_layout(x, F.col(sci)))
                          .otherwise(F.col(java)))
              .drop(java, short, sci))
