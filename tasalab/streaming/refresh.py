"""Incremental monthly refresh of the bulletin indicators.

New bulletin pages land as Parquet files in a landing folder.  A file-source
stream reads them in modification-time order; each micro-batch:

1. keeps the pages that belong to the first landing of their path, whichever
   batches that landing's pages come in, and skips later landings;
2. parses the paths it added pages to, from all the pages kept for them.  Pages
   of earlier batches are read only where a landing goes on in this one;
3. recomputes the indicator fact of every domain the batch touched from the
   parsed bulletins of those domains, so the annual change is always taken over
   the merged history;
4. refits Holt-Winters on those domains' series and replaces their forecasts.

All tables are partitioned by batch, and a batch only overwrites partitions of
its own.  A domain's rows are those of the last batch that touched it.  So a
batch writes a few files, however many domains there are, and replaying it after
a failure, or restarting from the checkpoint, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasalab.operators import bulletins as bt
from tasalab.operators import forecasting as fc
from tasalab.plans import bulletins as pb

PAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
    T.StructField("landed_at", T.TimestampType()),
])
BATCH = T.StructField("lote", T.LongType())
PAGES = "paginas"
PARSED = "boletines_procesados"
FACT = "fact_indicadores"
FORECAST = "prediccion_td"
RATES = pb.RATES


def _read(spark: SparkSession, warehouse: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of the refresh with the batch of each row, empty before its first write."""
    schema = T.StructType([*schema.fields, BATCH])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{warehouse}/{name}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{warehouse}/{name}").select(*schema.names)


def _write(df: DataFrame, warehouse: str, name: str, epoch: int) -> DataFrame:
    """Write the rows of one batch in place of those that an earlier try left, and read them back."""
    (df.withColumn("lote", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lote").parquet(f"{warehouse}/{name}"))
    return _read(df.sparkSession, warehouse, name, df.schema).where(F.col("lote") == epoch).drop("lote")


def _current(rows: DataFrame, key: str) -> DataFrame:
    """The rows of each key's last batch."""
    return rows.join(rows.groupBy(key).agg(F.max("lote").alias("lote")), [key, "lote"], "left_semi").drop("lote")


def first_landings(spark: SparkSession, warehouse: str, batch: DataFrame, epoch: int) -> DataFrame:
    """All known pages of the paths whose first landing has new pages in the batch, which are stored."""
    earlier = _read(spark, warehouse, PAGES, PAGE_SCHEMA).where(F.col("lote") < epoch)
    known = earlier.groupBy("path").agg(F.min("landed_at").alias("_known"))
    first = (batch.groupBy("path").agg(F.min("landed_at").alias("_first")).join(known, "path", "left")
             .select("path", F.coalesce("_known", "_first").alias("landed_at"), F.col("_known").isNotNull().alias("_goes_on")))
    found = Observation()
    new = batch.join(first, ["path", "landed_at"]).observe(found, F.count_if("_goes_on").alias("n"))
    new = _write(new.select(*PAGE_SCHEMA.names), warehouse, PAGES, epoch)
    if not found.get["n"]:
        return new
    return new.unionByName(earlier.drop("lote").join(new.select("path").distinct(), "path", "left_semi"))


def parsed_records(pages: DataFrame) -> DataFrame:
    """Parsed bulletins (accepted or not) with the fields the fact needs."""
    parsed = bt.parse_bulletins(bt.leading_pages(pages))
    return parsed.select("path", "domain", "fuente_archivo", "anio", "mes", "valido", "es_pdf", "metodo", *RATES)


def fact_for(parsed: DataFrame) -> DataFrame:
    """Indicator fact rows (one per domain and month) of the given parsed bulletins."""
    acc = bt.accepted_bulletins(parsed)
    return pb.indicator_fact_rows(bt.with_annual_change(acc)).select(
        "domain", "id_periodo", *RATES, "variacion_anual_td")


def process_batch(spark: SparkSession, warehouse: str, batch: DataFrame, epoch: int, horizon: int = 6) -> None:
    """One idempotent refresh step for the pages of a batch."""
    new = _write(parsed_records(first_landings(spark, warehouse, batch, epoch)), warehouse, PARSED, epoch)
    touched = new.where(F.col("domain").isNotNull()).select("domain").distinct()
    versions = _read(spark, warehouse, PARSED, new.schema).where(F.col("lote") <= epoch)
    values = [c for c in new.columns if c != "path"]
    parsed = (versions.join(touched, "domain", "left_semi").groupBy("path")
              .agg(F.max_by(F.struct(*values), "lote").alias("_v")).select("path", "_v.*"))

    fact = _write(fact_for(parsed), warehouse, FACT, epoch)
    series = pb.series_from_fact(fact.withColumn("sexo", F.lit("Total")).withColumn("zona", F.lit("Total"))).select(
        F.col("domain").alias("area"), F.col("ds").alias("fecha"), F.col("y").alias("tasa_desocupacion"))
    models = fc.holt_winters_models(series, ["area"], horizon=horizon)
    _write(fc.interval_residual(models, ["area"]).withColumn("modelo", F.lit("holt_winters")), warehouse, FORECAST, epoch)


def start_refresh(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                  files_per_batch: int | None = 1) -> StreamingQuery:
    """Run the refresh over everything landed so far (``availableNow``), resuming from ``checkpoint``.

    Without ``files_per_batch`` all new files make one batch.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(PAGE_SCHEMA).options(recursiveFileLookup=True, **limit).parquet(landing)
    return (stream.writeStream.foreachBatch(lambda df, epoch: process_batch(spark, warehouse, df, epoch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def refreshed_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The indicator fact as the refresh left it."""
    schema = fact_for(parsed_records(spark.createDataFrame([], PAGE_SCHEMA))).schema
    return _current(_read(spark, warehouse, FACT, schema), "domain")


def refreshed_forecasts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The forecasts as the refresh left them."""
    schema = "area string, paso int, fecha date, td_predicha double, td_lower double, td_upper double, modelo string"
    return _current(_read(spark, warehouse, FORECAST, T.StructType.fromDDL(schema)), "area")
