"""Continuous ingestion of landed survey microdata files into the respondent fact.

A file-source stream picks up new Parquet files of respondent rows.  Each
micro-batch decodes its rows as the batch load does and appends them to the
fact, partitioned by survey year and batch id.  A small table next to the fact
records the landing that each source file counts in, its first.  All parts of
that landing are loaded, in whichever batches they come; another landing of the
same source file is skipped.  A replayed batch overwrites exactly its own
partitions (dynamic partition overwrite), so the fact holds every file once
after any number of restarts.  There is no lateness cut-off: a file that lands
months after its survey month is loaded like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasalab.operators import microdata as md
from tasalab.operators.joins import dimension
from tasalab.sources.store import open_partitions

PERSON_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("household_id", T.LongType()),
    T.StructField("source_file", T.StringType()), T.StructField("mes", T.IntegerType()),
    T.StructField("p6020", T.IntegerType()), T.StructField("p6040", T.IntegerType()),
    T.StructField("p6210", T.IntegerType()), T.StructField("dpto", T.IntegerType()),
    T.StructField("clase", T.IntegerType()), T.StructField("rama2d", T.IntegerType()),
    T.StructField("p6430", T.IntegerType()), T.StructField("inglabo", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])


def _landings(spark: SparkSession, fact_path: str, before_batch: int) -> DataFrame:
    """The landing of each source file that earlier batches have loaded."""
    folder = f"{fact_path}_landings"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    schema = "source_file string, first timestamp, lote int"
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).where(F.col("lote") < before_batch)


def append_batch(spark: SparkSession, batch: DataFrame, epoch: int, departments: DataFrame, fact_path: str) -> None:
    """Decode one batch and write it as the batch's own partitions of the fact."""
    known = _landings(spark, fact_path, epoch).select("source_file", "first")
    new = (batch.groupBy("source_file").agg(F.min("landed_at").alias("first"))
           .join(known, "source_file", "left_anti").withColumn("lote", F.lit(epoch)).persist())
    counted = dimension(known.unionByName(new.drop("lote")).withColumnRenamed("first", "landed_at"))
    rows = md.microdata_fact(batch.join(counted, ["source_file", "landed_at"], "left_semi"), departments)
    out = rows.withColumn("anio", F.floor(F.col("id_periodo") / 100).cast("int")).withColumn("lote", F.lit(epoch))
    with open_partitions(out.sparkSession):
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("anio", "lote")
         .parquet(fact_path))
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("lote")
     .parquet(f"{fact_path}_landings"))
    new.unpersist()


def start_ingest(spark: SparkSession, landing: str, departments: DataFrame, fact_path: str, checkpoint: str,
                 files_per_batch: int | None = 1) -> StreamingQuery:
    """Ingest everything landed so far (``availableNow``), resuming from ``checkpoint``.

    Without ``files_per_batch`` all new files make one batch.
    """
    deps = departments.persist()
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(PERSON_SCHEMA).options(recursiveFileLookup=True, **limit).parquet(landing)
    return (stream.writeStream.foreachBatch(lambda df, epoch: append_batch(spark, df, epoch, deps, fact_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingested_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path)
