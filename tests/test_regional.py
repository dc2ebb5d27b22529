"""Regional bulletins and the comparison of cities, on small tables written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tasalab.operators import regional

PAGES = "path string, page int, text string, tables array<array<array<string>>>, landed_at timestamp"
HEADER = ["Ciudad", " td", "TO\n", "TGP"]


def page(name: str, *tables, number: int = 0, day: int = 1) -> tuple:
    return f"boletines_regionales/norte/{name}", number, None, [list(t) for t in tables], dt.datetime(2025, 1, day)


@pytest.fixture
def bulletins(spark):
    rows = [
        page("bol-GEIH-ene2024.pdf", [["Aurora", "9,9", "50,0", "60,0"], HEADER, [" AURORA\n Alta ", "10,5", "50.25", "90"],
                                      ["Zafiro", "n.d.", None, "4"], [None, "10", "50", "60"], ["Corta"],
                                      ["Area", "TGP", "TD", "TO"], ["Dorado", "60", "11", "51"]]),
        page("bol-GEIH-ene2025.pdf", [HEADER, ["Aurora Alta", "12,0", "52", "62"]]),
        page("bol-GEIH-ene2025.pdf", [HEADER, ["Aurora Alta", "11,0", "52", "62"]], day=2),
        page("bol-GEIH-ene2025.pdf", [HEADER, ["aurora alta", "13,0", "52", "62"]], number=7, day=2),
        page("bol-GEIH-xyz2025.pdf", [HEADER, ["Aurora Alta", "12,0", "52", "62"]]),
        page("bol-GEIH-feb2025.pdf"),
    ]
    return regional.bulletins_with_tables(spark.createDataFrame(rows, PAGES))


def test_regional_series(bulletins):
    rows = regional.regional_series(regional.regional_rates(bulletins)).drop("region", "fuente_archivo").collect()
    assert set(map(tuple, rows)) == {
        ("aurora alta", dt.date(2024, 1, 1), 10.5, 50.25, None, None),
        ("dorado", dt.date(2024, 1, 1), 11.0, 51.0, 60.0, None),
        ("aurora alta", dt.date(2025, 1, 1), 11.0, 52.0, 62.0, 0.5),
    }


def test_bulletins_without_rates(bulletins):
    rows = regional.bulletins_without_rates(bulletins, regional.regional_rates(bulletins)).collect()
    assert {(r["fuente_archivo"], r["motivo"]) for r in rows} == {
        ("bol-GEIH-xyz2025.pdf", "nombre"), ("bol-GEIH-feb2025.pdf", "sin_datos")}


def test_cities_share_a_rank_and_aggregates_are_left_out(spark):
    day = dt.date(2024, 3, 1)
    series = spark.createDataFrame([("aurora alta", day, 10.0), ("aurora alta", day, 12.0), ("dorado", day, 11.0),
                                    ("zafiro", day, 9.0), ("nacional", day, 20.0)],
                                   "area string, fecha date, tasa_desocupacion double")
    informality = spark.createDataFrame([(202401, "Dorado", "Total", 40.0), (202401, "Dorado", "Mujer", 99.0)],
                                        "id_periodo int, ciudad string, sexo string, tasa_informalidad double")
    cities = spark.createDataFrame([("Aurora  Alta", 1.0, 1.0, "A"), ("Dorado", 1.0, 1.0, "B"), ("Zafiro", 1.0, 1.0, "B"),
                                    ("Nacional", None, None, None)],
                                   "ciudad string, latitud double, longitud double, region string")
    rows = regional.city_labour_profile(series, informality, cities).collect()
    assert {(r["ciudad"], r["td_promedio"], r["informalidad_promedio"], r["puesto_td"], r["puesto_informalidad"])
            for r in rows} == {("Aurora  Alta", 11.0, None, 1, None), ("Dorado", 11.0, 40.0, 1, 1), ("Zafiro", 9.0, None, 3, None)}
