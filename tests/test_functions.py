"""Column functions checked against plain-Python versions on small hand-made rows."""

from __future__ import annotations

from fractions import Fraction

from tasalab.functions import human_size
from tasalab.functions.text import parse_decimal, strip_space, title_case


def _size(n: int) -> str:
    units = ["B", "KB", "MB", "GB", "TB"]
    v, k = Fraction(n), 0
    while v >= 1024 and k < len(units) - 1:
        v, k = v / 1024, k + 1
    tenths = round(v * 10)
    return f"{tenths // 10}.{tenths % 10} {units[k]}"


def test_human_size(spark):
    sizes = [0, 1, 1023, 1024, 1075, 1536, 97351, 1024 ** 2 - 1, 1024 ** 2, 5 * 1024 ** 4 + 7, 3 * 1024 ** 5]
    rows = spark.createDataFrame([(s,) for s in sizes], "b long").select("b", human_size("b").alias("s")).collect()
    assert {r["b"]: r["s"] for r in rows} == {s: _size(s) for s in sizes}


def test_text_helpers(spark):
    texts = ["  aux. de caja/banco\t", " ÑANDÚ  grande ", "", None, "x", "12ab cd-ef"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", title_case(strip_space("t")).alias("tc")).collect()
    got = {r["t"]: r["tc"] for r in rows}
    assert got["  aux. de caja/banco\t"] == "Aux. De Caja/Banco"
    assert got[" ÑANDÚ  grande "] == "Ñandú  Grande"
    assert got[""] == "" and got[None] is None and got["x"] == "X" and got["12ab cd-ef"] == "12Ab Cd-Ef"


def test_parse_decimal(spark):
    cases = {" 12.5 ": 12.5, "-3": -3.0, ".5": 0.5, "7.": 7.0, "x": None, "nan": None, "": None,
             "1.234.567": None, "1,5": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", parse_decimal("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == cases
