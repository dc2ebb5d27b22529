"""Income gaps, inequality, unemployment drivers and seasonal adjustment on small rows with known results."""

from __future__ import annotations

from datetime import date

import pytest

from tasalab.operators import labour_comparisons as lc
from tasalab.operators import series

EMPLOYED = "anio int, id_departamento string, sexo string, grupo_edad string, p6210 int, p6430 int, zona string, fex double, inglabo double"


def employed(spark, *rows):
    return spark.createDataFrame([(2024, dep, sex, "29-45", level, None, "Resto", fex, income)
                                  for dep, sex, level, fex, income in rows], EMPLOYED)


def test_gap_between_workers_of_the_same_kind(spark):
    rows = employed(spark, (None, "Mujer", 1, 1.0, 80.0), (None, "Hombre", 1, 3.0, 100.0), (None, "Mujer", 2, 1.0, 500.0),
                    ("05", "Mujer", 1, 1.0, 10.0), ("05", "Sin dato", 1, 1.0, 10.0), ("08", "Sin dato", 1, 1.0, 10.0))
    found = {row["id_departamento"]: tuple(row)[2:] for row in lc.income_gap(rows).collect()}
    assert found == {None: (2, 1, -190.0, 20.0, 50.0), "05": (1, 0, None, None, 0.0)}


def test_inequality_against_all_pairs_of_people(spark):
    people = [(3.0, 1.0), (1.0, 7.0), (2.0, 7.0), (4.0, 20.0), (1.0, 1000.0), (9.0, 20.0)]
    rows = employed(spark, *[("05", "Mujer", 1, fex, income) for fex, income in people],
                    *[(None, "Hombre", 1, fex, 5.0) for fex, _ in people])
    found = {row["id_departamento"]: row for row in lc.income_inequality(rows).collect()}
    single = sorted(income for fex, income in people for _ in range(int(fex)))  # 20 people
    total = sum(single)
    gini = sum(abs(a - b) for a in single for b in single) / (2 * len(single) * total)
    assert found["05"]["gini"] == pytest.approx(gini, abs=1e-6)
    assert found["05"]["decil_superior"] == pytest.approx(100 * sum(single[-2:]) / total, abs=1e-6)
    assert found["05"]["palma"] == pytest.approx(sum(single[-2:]) / sum(single[:8]), abs=1e-6)
    assert tuple(found[None])[2:] == (6, 20.0, 0.0, 10.0, 0.25)


def test_drivers_add_up_to_the_whole_change(spark):
    schema = "id_periodo int, id_departamento string, sexo string, grupo_edad string, zona string, condicion int, fex double, motivo string"
    rows = [(202401 + 100 * (i % 2) + i % 5, str(i % 3), "Mujer" if i % 7 else None, "15-28", "Resto", 1 + (i * i) % 3 % 2, 1.0 + i % 4, None)
            for i in range(60)] + [(202512, "9", "Hombre", "15-28", "Resto", 2, 5.0, None), (202401, "1", "Hombre", "15-28", "Resto", 2, 9.0, "x")]
    people = spark.createDataFrame(rows, schema)
    rate = []
    for year in (2024, 2025):
        force = [(row[5], row[6]) for row in rows if row[0] // 100 == year and row[7] is None]
        rate.append(100 * sum(fex for state, fex in force if state == 2) / sum(fex for _, fex in force))
    effects: dict[str, float] = {}
    for row in lc.unemployment_drivers(people, (2024, 2025)).collect():
        effects[row["corte"]] = effects.get(row["corte"], 0) + row["efecto_tasa"] + row["efecto_peso"]
    assert effects == pytest.approx(dict.fromkeys(["departamento", "sexo", "grupo_edad", "zona", "mes"], rate[1] - rate[0]), abs=1e-4)
    assert lc.unemployment_drivers(people.where("id_periodo < 202500"), (2024, 2025)).isEmpty()


def test_a_pure_season_is_removed(spark):
    season = [3, 1, -2, 0, 0, 1, -1, -2, 2, 1, -1, -2]
    rows = [("a", date(2015 + i // 12, 1 + i % 12, 1), 10 + 0.1 * i + season[i % 12]) for i in range(48)]
    short = [("b", day, td) for _, day, td in rows[:20]]
    found = series.seasonally_adjusted(spark.createDataFrame(rows + short, "area string, fecha date, td double")).collect()
    adjusted = sorted((row["fecha"], row["td_ajustada"]) for row in found if row["area"] == "a")
    assert [value for _, value in adjusted] == pytest.approx([10 + 0.1 * i for i in range(48)], abs=1e-6)
    assert {row["td_ajustada"] for row in found if row["area"] == "b"} == {None}
