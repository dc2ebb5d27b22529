"""Jobs that write their outputs: the files exist and hold what the matching query returns."""

from __future__ import annotations

from tasalab.plans import bulletins, series
from tasalab.sources.store import TableStore, open_partitions


def test_bulletin_parse_writes_series_rejects_and_summary(spark, small, tmp_path):
    out = bulletins.run_bulletin_parse(spark, small, str(tmp_path / "boletines"), run_ts="2026-03-01 00:00:00")
    written = spark.read.parquet(out["serie_temporal"])
    assert written.count() == bulletins.bulletins_to_series(spark, small).count()
    rejects = spark.read.json(out["rechazos"])
    assert rejects.count() == bulletins.rejected_bulletins(spark, small).count()
    assert spark.read.json(out["resumen"]).count() >= 1


def test_clean_series_job_reports_repeated_months(spark, small, tmp_path):
    out = series.run_clean_rate_series(spark, small, str(tmp_path / "serie"))
    assert spark.read.parquet(out["serie_limpia"]).count() == series.clean_rate_series(spark, small).count()
    raw = spark.read.parquet(f"{small}/rate_series.parquet")
    removed = sum(r["meses_repetidos"] for r in spark.read.json(out["meses_repetidos"]).collect())
    assert removed == raw.count() - raw.select("area", "anio", "mes").distinct().count()


def test_partitioned_writes_do_not_sort_the_rows(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_part (id LONG, part LONG) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/table'")
    write = "EXPLAIN INSERT INTO by_part SELECT id, id % 3 FROM range(100)"
    assert "Sort" in spark.sql(write).first()[0]
    with open_partitions(spark):
        assert "Sort" not in spark.sql(write).first()[0]
    assert "Sort" in spark.sql(write).first()[0]
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(100).selectExpr("id", "id % 70 AS part"), ["part"])  # more partitions than open files
    assert sorted(map(tuple, store.read("t").collect())) == [(i, i % 70) for i in range(100)]
