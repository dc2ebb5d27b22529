"""Landing-area audit over a listing of files with their bytes ``(path, modification_time, length, content)``.

The same listing comes from ``spark.read.format('binaryFile')`` on a real
landing folder.  Checksums and header lines are computed in the JVM per file;
per-source judgements are one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import extension, first_segment, human_size, last_segment

SOURCES = [("SENA", "sena"), ("DANE_boletines", "boletines"), ("GEIH", "geih"), ("FILCO", "informalidad")]
XLSX_MAGIC = "504B0304"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as the listing the audit works on (recursive, all files)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.regexp_replace("path", "^.*?" + folder.rstrip("/") + "/", "").alias("path"),
                    "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def file_inventory(files: DataFrame, extensions: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Kept files of each source folder with name, bytes, readable size, modification minute and MD5.

    ``keep`` names extra columns of ``files`` to carry along.
    """
    extensions = extensions or presets.SOURCE_EXTENSIONS
    src = first_segment("path")
    allowed = None
    for folder, exts in extensions.items():
        cond = (src == folder) & F.col("path").contains("/") & extension("path").isin(*exts)
        allowed = cond if allowed is None else allowed | cond
    return files.where(allowed).select(
        "path", src.alias("fuente"), last_segment("path").alias("nombre"), F.col("length").alias("bytes"),
        human_size("length").alias("tamanio"), F.date_format("modification_time", "yyyy-MM-dd HH:mm").alias("modificado"),
        F.md5("content").alias("md5"), *keep)


def header_audit(files: DataFrame) -> DataFrame:
    """Column names from the first line of every '.csv' file; unreadable files are flagged.

    The first line is the content up to the first line feed, without a leading
    byte order mark or a trailing carriage return.  A file is unreadable when it
    is empty or that line is not valid UTF-8.
    """
    csv = files.where(F.lower(last_segment("path")).endswith(".csv"))
    raw_line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    df = csv.select("path", ((F.length("content") > 0) & F.is_valid_utf8(raw_line)).alias("legible"),
                    raw_line.alias("_raw"))
    raw = F.col("_raw")
    no_bom = F.when(raw.startswith("\ufeff"), raw.substr(F.lit(2), F.length(raw))).otherwise(raw)
    df = df.withColumn("_nb", no_bom)
    nb = F.col("_nb")
    line = F.when(nb.endswith("\r"), nb.substr(F.lit(1), F.length(nb) - 1)).otherwise(nb)
    cols = F.transform(F.split(line, ",", -1), lambda x: F.trim(x))
    return df.select("path", "legible", F.when(F.col("legible"), cols).alias("columnas"))


def missing_columns(headers: DataFrame, folder: str = "sena", required=presets.ENROLMENT_REQUIRED_COLUMNS) -> DataFrame:
    """Required names absent (ignoring case) from each readable header under ``folder``."""
    req = F.array(*[F.lit(c) for c in required])
    rows = headers.where(F.col("legible") & (first_segment("path") == folder) & F.col("path").contains("/"))
    return rows.select("path", F.explode(F.array_except(req, F.transform("columnas", lambda c: F.lower(c))))
                       .alias("columna_faltante"))


def _null_over_limit(records: DataFrame, max_pct: float) -> DataFrame:
    n = F.count(F.lit(1))
    worst = F.greatest(*[F.try_divide(100.0 * F.count_if(F.col(c).isNull()), n) for c in records.columns])
    return records.agg(F.coalesce(worst > max_pct, F.lit(False)).alias("_nulls_high"))


def source_status(files: DataFrame, records: DataFrame, max_pct: float = presets.MAX_NULL_PCT,
                  min_bulletin_bytes: int = presets.MIN_BULLETIN_BYTES) -> DataFrame:
    """Status, file count, total bytes and alerts of each of the four sources."""
    inv = file_inventory(files.withColumn("_head", F.substring("content", 1, 4)), keep=("_head",))
    geih_year = F.regexp_extract("path", r"^geih/([0-9]{4})/", 1)
    src = (F.when(F.col("fuente") == "sena", "SENA").when(F.col("fuente") == "boletines", "DANE_boletines")
           .when((F.col("fuente") == "geih") & geih_year.isin("2024", "2025"), "GEIH")
           .when(F.col("fuente") == "informalidad", "FILCO"))
    inv = inv.withColumn("_src", src).where(F.col("_src").isNotNull())
    unreadable_xlsx = (F.col("bytes") == 0) | (
        F.lower(F.col("nombre")).endswith(".xlsx") & (F.hex("_head") != XLSX_MAGIC))
    missing = missing_columns(header_audit(files)).select("path").distinct().withColumn("_miss", F.lit(True))
    inv = inv.join(missing, "path", "left")
    per = inv.groupBy("_src").agg(
        F.count(F.lit(1)).alias("archivos"), F.sum("bytes").alias("bytes_total"),
        F.count_if(F.col("bytes") < min_bulletin_bytes).alias("_small"),
        F.count_if(unreadable_xlsx).alias("_unreadable"), F.count_if(F.col("_miss")).alias("_missing_cols"),
        F.count_if(geih_year == "2024").alias("_y2024"), F.count_if(geih_year == "2025").alias("_y2025"))
    spark = files.sparkSession
    base = spark.createDataFrame([(s,) for s, _ in SOURCES], "fuente string")
    nulls = _null_over_limit(records, max_pct)
    df = (base.join(per, base["fuente"] == per["_src"], "left").drop("_src")
          .withColumn("_k", F.lit(1)).join(nulls.withColumn("_k", F.lit(1)), "_k", "left").drop("_k"))
    n = F.coalesce(F.col("archivos"), F.lit(0))
    alerts_sena = F.array_compact(F.array(
        F.when(F.col("_missing_cols") > 0, F.lit("archivo sin columnas requeridas")),
        F.when(F.col("_nulls_high"), F.lit(f"columna con mas de {max_pct:g}% de nulos"))))
    estado = (F.when(F.col("fuente") == "SENA", F.when(n == 0, "ERROR").when(F.size(alerts_sena) > 0, "ADVERTENCIA")
                     .otherwise("OK"))
              .when(F.col("fuente") == "DANE_boletines", F.when(n == 0, "ERROR").when(F.col("_small") > 0, "ADVERTENCIA")
                    .otherwise("OK"))
              .when(F.col("fuente") == "GEIH", F.when((F.coalesce("_y2024", F.lit(0)) == 0) & (F.coalesce("_y2025", F.lit(0)) == 0),
                                                      "PENDIENTE")
                    .when((F.coalesce("_y2024", F.lit(0)) == 0) | (F.coalesce("_y2025", F.lit(0)) == 0), "PARCIAL")
                    .otherwise("OK"))
              .otherwise(F.when(n == 0, "PENDIENTE").when(F.col("_unreadable") > 0, "ADVERTENCIA").otherwise("OK")))
    alertas = (F.when(F.col("fuente") == "SENA", F.when(n == 0, F.array(F.lit("sin archivos"))).otherwise(alerts_sena))
               .when(F.col("fuente") == "DANE_boletines", F.array_compact(F.array(
                   F.when(n == 0, F.lit("sin archivos")),
                   F.when(F.col("_small") > 0, F.format_string("%d archivos de menos de %d bytes", F.col("_small"),
                                                               F.lit(min_bulletin_bytes))))))
               .when(F.col("fuente") == "GEIH", F.array_compact(F.array(
                   F.when(F.coalesce("_y2024", F.lit(0)) == 0, F.lit("sin archivos de 2024")),
                   F.when(F.coalesce("_y2025", F.lit(0)) == 0, F.lit("sin archivos de 2025")))))
               .otherwise(F.array_compact(F.array(
                   F.when(n == 0, F.lit("sin archivos")),
                   F.when(F.col("_unreadable") > 0, F.format_string("%d archivos ilegibles", F.col("_unreadable")))))))
    total = F.coalesce(F.col("bytes_total"), F.lit(0)).cast("long")
    return df.select("fuente", estado.alias("estado"), n.cast("long").alias("archivos"), total.alias("bytes_total"),
                     human_size(total).alias("tamanio_total"),
                     F.coalesce(alertas, F.array().cast("array<string>")).alias("alertas"))


def lake_readiness(status: DataFrame) -> DataFrame:
    """Sources per status; ready when none is 'ERROR' (all pending counts as ready)."""
    def c(s: str):
        return F.count_if(F.col("estado") == s).cast("int")

    return status.agg(F.count(F.lit(1)).cast("int").alias("total_fuentes"), c("OK").alias("ok"),
                      c("ADVERTENCIA").alias("advertencia"), c("PARCIAL").alias("parcial"),
                      c("PENDIENTE").alias("pendiente"), c("ERROR").alias("error"),
                      (F.count_if(F.col("estado") == "ERROR") == 0).alias("listo"))

