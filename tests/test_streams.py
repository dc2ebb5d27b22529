"""The streams load every part of a landing once, whatever batches and restarts come between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tasalab.plans import bulletins
from tasalab.streaming import microdata, refresh


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day)


def test_a_source_file_in_two_landed_files_is_loaded_whole(spark, small, tmp_path):
    departments = spark.read.parquet(f"{small}/departments.parquet")
    landing, fact, checkpoint = (str(tmp_path / name) for name in ("landing", "fact", "checkpoint"))

    def land(name: str, people: range, landed: dt.datetime) -> None:
        rows = [(person, None, "geih/2024/A.csv", 3, 1, 40, None, 5, 1, None, None, 1.0, landed) for person in people]
        spark.createDataFrame(rows, microdata.PERSON_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        microdata.start_ingest(spark, landing, departments, fact, checkpoint).awaitTermination()

    land("first", range(0, 5), at(1))
    land("second", range(5, 10), at(1))  # the rest of the same landing, after a restart
    land("again", range(0, 10), at(9))  # a later landing of a known file
    people = [row[0] for row in microdata.ingested_fact(spark, fact).select("person_id").collect()]
    assert sorted(people) == list(range(10))


def test_a_bulletin_in_two_landed_files_is_parsed_whole(spark, tmp_path):
    # Made-up bulletins: the figures stand in a table on the second page.
    table = [[["", "TGP", "TO", "TD"], ["Total nacional", "64,0", "57,0", "10,9"]]]
    revised = [[["", "TGP", "TO", "TD"], ["Total nacional", "64,0", "57,0", "11,5"]]]
    path = "boletines/norte/bol-GEIH-mar2024.pdf"
    landing, warehouse, checkpoint = (str(tmp_path / name) for name in ("landing", "warehouse", "checkpoint"))

    def land(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, refresh.PAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        refresh.start_refresh(spark, landing, warehouse, checkpoint).awaitTermination()

    land("first", [(path, 0, "Boletín", [], at(1))])
    assert refresh.refreshed_fact(spark, warehouse).count() == 0
    land("second", [(path, 1, "Cuadro", table, at(1))])
    land("again", [(path, 0, "Boletín", revised, at(9))])
    rows = refresh.refreshed_fact(spark, warehouse).collect()
    assert [(row["domain"], row["id_periodo"], row["tasa_desocupacion"]) for row in rows] == [("norte", 202403, 10.9)]


def test_refresh_equals_the_batch_load(spark, small, tmp_path):
    pages = spark.read.parquet(f"{small}/bulletin_pages.parquet").select(*refresh.PAGE_SCHEMA.names)
    first = pages.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    once = pages.join(first, ["path", "landed_at"], "left_semi")
    once.repartition(2, "path").write.parquet(str(tmp_path / "landing"))
    refresh.start_refresh(spark, str(tmp_path / "landing"), str(tmp_path / "warehouse"),
                          str(tmp_path / "checkpoint")).awaitTermination()
    once.write.parquet(str(tmp_path / "tables" / "bulletin_pages.parquet"))
    got = refresh.refreshed_fact(spark, str(tmp_path / "warehouse"))
    want = bulletins.load_indicator_fact(spark, str(tmp_path / "tables")).select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_new_files_make_one_batch_and_replace_the_forecasts(spark, tmp_path):
    # Made-up bulletins of 25 months, the last of which lands later.
    names = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]
    rows = [(f"boletines/norte/bol-GEIH-{names[i % 12]}{2021 + i // 12}.pdf", 0, "Cuadro",
             [[["Total nacional", "64,0", "57,0", f"{10 + i % 5},{i % 10}"]]], at(1)) for i in range(25)]
    landing, warehouse, checkpoint = (str(tmp_path / name) for name in ("landing", "warehouse", "checkpoint"))
    for name, some in (("first", rows[:24]), ("second", rows[24:])):
        spark.createDataFrame(some, refresh.PAGE_SCHEMA).repartition(3).write.parquet(f"{landing}/{name}")
        run = refresh.start_refresh(spark, landing, warehouse, checkpoint, files_per_batch=None)
        run.awaitTermination()
        assert sum(batch["numInputRows"] > 0 for batch in run.recentProgress) == 1
    assert refresh.refreshed_fact(spark, warehouse).count() == 25
    ahead = sorted(row["fecha"] for row in refresh.refreshed_forecasts(spark, warehouse).collect())
    assert ahead == [dt.date(2023, month, 1) for month in range(2, 8)]
