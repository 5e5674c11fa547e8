"""Report numbers print like Java's shortest round-trip form; checked against Python's repr."""

import random
import struct
from decimal import Decimal

from tessera.functions.formatting import with_double_text


def java_text(x: float) -> str:
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, ax = ("-" if x < 0 else ""), abs(x)
    t = Decimal(repr(ax)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    if 1e-3 <= ax < 1e7:
        if exp >= 0:
            return sign + digits[:exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1:] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def test_examples(spark):
    values = [0.25, 1.0, 1e-4, 1.2e7, 4800.0, 2400.5, 0.001, 1e7, 1e23, 0.0, -2.5, 123456.789]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = {r.d: r.s for r in with_double_text(df, "d", "s").collect()}
    assert got[0.25] == "0.25" and got[1e-4] == "1.0E-4" and got[1.2e7] == "1.2E7"
    assert got[4800.0] == "4800.0" and got[1e23] == "1.0E23" and got[0.001] == "0.001"
    assert all(got[v] == java_text(v) for v in values)


def test_random_scores(spark):
    rng = random.Random(7)
    values = [rng.random() * 10 ** rng.randint(-5, 8) for _ in range(5000)]
    values += [rng.random() * 20 for _ in range(5000)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(2000)]
    values = [v for v in values if v == v and abs(v) < 1e300]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    rows = with_double_text(df, "d", "s").collect()
    bad = [(r.d, r.s) for r in rows if r.s != java_text(r.d) and 1e-300 < abs(r.d) < 1e17]
    assert not bad
