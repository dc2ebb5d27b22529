"""Warehouse loads: reports per source, repeated loads and damaged files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tasalab.operators import forecasting as operators
from tasalab.plans import forecasting, warehouse
from tasalab.sources.sinks import anti_join
from tasalab.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def report_of(df) -> dict[str, tuple]:
    return {r["fuente"]: (r["estado"], r["leidas"], r["agregadas"], r["existentes"], r["total"]) for r in df.collect()}


def test_second_load_adds_nothing(spark, small, store):
    sources = warehouse.fact_sources(lambda name: spark.read.parquet(f"{small}/{name}.parquet"))
    first = report_of(warehouse.load_facts(store, sources))
    expected = {name: build().count() for name, build in sources.items()}
    assert first == {name: ("ok", n, n, 0, n) for name, n in expected.items()}
    again = report_of(warehouse.load_facts(store, sources))
    assert again == {name: ("ok", n, 0, n, n) for name, n in expected.items()}


def test_reload_replaces_files_and_keeps_other_rows(spark, store):
    columns = "landed_file string, record_no int, id_periodo int, ocupacion string, inscritos double, fuente string"

    def load(*rows):
        new = spark.createDataFrame([(f, n, 201901, "x", v, "SENA") for f, n, v in rows], columns)
        return report_of(warehouse.load_facts(store, {"SENA": lambda: new}))["SENA"]

    assert load(("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)) == ("ok", 3, 3, 0, 3)
    assert load(("a", 1, 9.0), ("c", 1, 4.0), (None, 1, 5.0)) == ("ok", 3, 2, 1, 4)
    stored = store.read("fact_demanda_sena").select("landed_file", "inscritos").collect()
    assert sorted(map(tuple, stored), key=str) == sorted([("a", 9.0), ("b", 3.0), ("c", 4.0), (None, 5.0)], key=str)


def test_informality_keeps_stored_rows(spark, store):
    columns = "id_periodo int, ciudad string, sexo string, tasa_informalidad double, fuente string"

    def load(*rows):
        new = spark.createDataFrame([(p, c, "Total", v, "DANE_GEIH_EISS") for p, c, v in rows], columns)
        return report_of(warehouse.load_facts(store, {"DANE_GEIH_EISS": lambda: new}))["DANE_GEIH_EISS"]

    load((202401, "Aurora", 50.0), (202401, None, 40.0))
    assert load((202401, "Aurora", 51.0), (202401, None, 41.0), (202402, "Aurora", 52.0)) == ("ok", 3, 1, 2, 3)
    stored = store.read("fact_informalidad").select("id_periodo", "ciudad", "tasa_informalidad").collect()
    assert set(map(tuple, stored)) == {(202401, "Aurora", 50.0), (202401, None, 40.0), (202402, "Aurora", 52.0)}


def test_damaged_and_missing_sources_are_reported(spark, small, store, tmp_path):
    damaged = tmp_path / "enrolment_records.parquet"
    spark.read.parquet(f"{small}/enrolment_records.parquet").limit(50).write.parquet(str(damaged))
    part = next(damaged.glob("part-*.parquet"))
    content = bytearray(part.read_bytes())
    content[4:200] = b"\0" * 196  # the footer stays whole, so only reading the rows fails
    (damaged / "part-damaged.parquet").write_bytes(bytes(content))

    def read(name):
        return spark.read.parquet(f"{tmp_path if name in ('enrolment_records', 'bulletin_pages') else small}/{name}.parquet")

    report = warehouse.load_facts(store, warehouse.fact_sources(read))
    states = {r["fuente"]: (r["estado"], bool(r["error"]), r["total"] > 0) for r in report.collect()}
    assert states == {"SENA": ("error", True, False), "DANE_BOLETIN": ("error", True, False),
                      "GEIH": ("ok", False, True), "DANE_GEIH_EISS": ("ok", False, True)}


def test_metrics_report_agrees_with_the_published_forecasts(spark, small):
    report = {r["area"]: r["horizonte"] for r in forecasting.metrics_report(spark, small).collect()}
    published = {r["area"]: r["count"] for r in forecasting.backtest_and_forecast(spark, small).groupBy("area").count().collect()}
    assert {area: n for area, n in report.items() if n is not None} == published


def test_revisions_correct_the_fact_once(spark, small, store):
    pages = spark.read.parquet(f"{small}/bulletin_pages.parquet")
    warehouse.load_facts(store, {"DANE_BOLETIN": warehouse.fact_sources(lambda _: pages)["DANE_BOLETIN"]})
    stored = store.read("fact_mercado_laboral", warehouse.SCHEMAS["fact_mercado_laboral"])
    first = stored.orderBy("domain", "id_periodo").first()
    gone = (F.col("domain") == first["domain"]) & (F.col("id_periodo") == first["id_periodo"])
    other = F.col("id_periodo") == stored.agg(F.max("id_periodo")).first()[0]
    changed = stored.where(~gone).withColumn("tasa_ocupacion", F.when(other, 1.0).otherwise(F.col("tasa_ocupacion")))
    store.write("fact_mercado_laboral", changed, ["anio"])
    changes = warehouse.apply_bulletin_revisions(store, pages).collect()
    assert [r["td_despues"] for r in changes if r["cambio"] == "nuevo"] == [first["tasa_desocupacion"]]
    assert {r["to_antes"] for r in changes if r["cambio"] == "revisado"} == {1.0}
    assert len(changes) == 1 + stored.where(other).count()
    assert warehouse.apply_bulletin_revisions(store, pages).isEmpty()


def test_forecast_errors_use_earlier_months_only(spark):
    rows = [("a", dt.date(2020 + i // 12, i % 12 + 1, 1), 10 + i % 12 / 4 + i * i / 500) for i in range(30) if i != 5]
    series = spark.createDataFrame(rows, "area string, fecha date, tasa_desocupacion double")
    errors = {(r["origen"], r["paso"]): r for r in operators.forecast_vs_actual(series).collect()}
    origins = [day for _, day, _ in rows[23:-1]]
    assert {day for day, _ in errors} == set(origins)
    for k, origin in enumerate(origins):
        known = operators.holt_winters_models(series.where(F.col("fecha") <= F.lit(origin)))
        for r in operators.holt_winters_forecast(known).collect():
            row = errors.get((origin, r["paso"]))
            assert (row is not None) == (r["paso"] <= len(origins) - k)
            assert row is None or row["td_predicha"] == pytest.approx(r["td_predicha"])


def test_few_keys_do_not_shuffle_the_stored_rows(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 3 AS k").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # so that the table with the keys counts as large
    try:
        left = anti_join(stored, stored.where("k = 1"), ["k"])
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 667
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
