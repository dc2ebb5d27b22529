"""Landing-area audit and portal link harvesting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasalab.operators import landing as ld
from tasalab.operators import portal
from tasalab.plans.common import table, work_folder
from tasalab.sources.sinks import write_json


def files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landed_files", "path", "modification_time", "length", "content")


def records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "enrolment_records")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Kept files per source with name, bytes, readable size, modification minute and MD5."""
    return ld.file_inventory(files(spark, root))


def header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Column names of every landed CSV file from its first line."""
    return ld.header_audit(files(spark, root))


def enrolment_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required enrolment columns absent from each landed enrolment CSV."""
    return ld.missing_columns(ld.header_audit(files(spark, root)))


def source_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of each of the four sources with the landing-audit rules."""
    return ld.source_status(files(spark, root), records(spark, root))


def lake_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Sources per status and whether processing may start."""
    return ld.lake_readiness(source_status(spark, root))


def audit_landing_lake(spark: SparkSession, root: str) -> DataFrame:
    """Per-source status of the landing audit (the report itself is written by :func:`run_audit`)."""
    return source_status(spark, root)


def run_audit(spark: SparkSession, root: str, out: str | None = None) -> dict:
    """Write the audit report: per-source status, file lists with checksums and the readiness summary.

    Alerts never stop the run.  The report is a folder with one JSON dataset
    per section, so a landing area with many files is written in parallel.
    """
    out = out or work_folder(spark, "auditoria")
    status = source_status(spark, root).persist()
    inventory = file_inventory(spark, root)
    write_json(status, f"{out}/fuentes")
    write_json(inventory.select("fuente", "path", "nombre", "bytes", "tamanio", "modificado", "md5"), f"{out}/archivos")
    write_json(ld.lake_readiness(status), f"{out}/resumen")
    status.unpersist()
    return {"fuentes": f"{out}/fuentes", "archivos": f"{out}/archivos", "resumen": f"{out}/resumen"}


def portal_pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "portal_pages", "page_id", "fetched_at", "html")


def harvest_download_links(spark: SparkSession, root: str) -> DataFrame:
    """Survey-module download links of the portal pages with safe local file names."""
    return portal.module_links(portal_pages(spark, root))


def run_harvest(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the list of links to download."""
    out = out or work_folder(spark, "enlaces")
    harvest_download_links(spark, root).write.parquet(f"{out}/enlaces")
    return f"{out}/enlaces"


def safe_download_names(spark: SparkSession, root: str) -> DataFrame:
    """A safe local file name for every data link label of the portal pages."""
    return portal.data_links(portal_pages(spark, root)).select("page_id", "posicion", "etiqueta", "nombre_archivo")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

FILE_INVENTORY_SQL = """
WITH named AS (
    SELECT path, length, modification_time, content, regexp_extract(path, '^([^/]*)', 1) AS fuente,
           regexp_extract(path, '([^/]*)$', 1) AS nombre,
           lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)) AS ext
    FROM landed_files
),
kept AS (
    SELECT * FROM named
    WHERE contains(path, '/') AND (
        (fuente = 'sena' AND ext IN ('.csv'))
        OR (fuente = 'boletines' AND ext IN ('.pdf'))
        OR (fuente = 'geih' AND ext IN ('.zip', '.csv', '.sav', '.dta'))
        OR (fuente = 'informalidad' AND ext IN ('.xlsx', '.csv', '.xls')))
),
scaled AS (
    SELECT *, CASE WHEN length >= 1099511627776 THEN 4 WHEN length >= 1073741824 THEN 3
                   WHEN length >= 1048576 THEN 2 WHEN length >= 1024 THEN 1 ELSE 0 END AS k
    FROM kept
),
tenths AS (
    SELECT *, CAST(length AS HUGEINT) * 10 // CAST(1024 ** k AS HUGEINT) AS q,
           CAST(length AS HUGEINT) * 10 % CAST(1024 ** k AS HUGEINT) AS r, CAST(1024 ** k AS HUGEINT) AS d
    FROM scaled
),
rounded AS (
    SELECT *, CAST(q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END AS BIGINT) AS t
    FROM tenths
)
SELECT path, fuente, nombre, CAST(length AS BIGINT) AS bytes,
       CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || ' ' || ['B', 'KB', 'MB', 'GB', 'TB'][k + 1]
           AS tamanio,
       strftime(modification_time, '%Y-%m-%d %H:%M') AS modificado, md5(content) AS md5
FROM rounded
"""
