"""Loading delivered application files whole or not at all.

A delivered file has a header, one record on each line and a last line that
states the number of records (``#rows=182``).  A file cut short lacks that line or
holds another number, and is set aside whole until it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import is_blank
from lendwise.session import work_path
from lendwise.sources.tables import APPLICATION_SCHEMA, LANDING_LINES, read_table

COLUMNS = ["SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "AMT_INCOME_TOTAL", "AMT_CREDIT", "ORGANIZATION_TYPE",
           "APPLIED_AT", "RECEIVED_AT"]
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",][^,]*+|)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(COLUMNS) - 1}}}\z"


def delivered_files(lines: DataFrame) -> DataFrame:
    """``file_name, first_line, records, complete`` of each file, from ``line_id, file_name, line``."""
    filled = ~is_blank("line")
    record = filled & ~F.col("line").startswith("#")
    files = lines.groupBy("file_name").agg(
        F.min(F.when(filled, F.col("line_id"))).alias("first_line"),
        F.min_by("line", F.when(filled, F.col("line_id"))).alias("_header"),
        F.max_by("line", F.when(filled, F.col("line_id"))).alias("_last"), F.count(F.when(record, 1)).alias("_lines"))
    # The header looks like a record, unless it starts with the mark itself.
    header = F.when(F.col("_header").startswith("#"), 0).when(F.col("_header").isNull(), 0).otherwise(1)
    files = files.select("file_name", "first_line", (F.col("_lines") - header).alias("records"), "_last")
    stated = F.concat(F.lit("#rows="), F.col("records").cast("string"))
    return files.select("file_name", "first_line", "records", F.coalesce(F.col("_last") == stated, F.lit(False)).alias("complete"))


def load_delivery_files(lines: DataFrame, table: str, quarantine: str, incomplete: str) -> DataFrame:
    """Write valid records of complete files to ``table``, their other records to ``quarantine`` and other files to ``incomplete``.

    Returns what each file added: ``file_name, complete, records, loaded, new_ids``.
    An id is new in the first file that loads it, so a file sent again adds none.
    """
    spark, files = lines.sparkSession, delivered_files(lines)
    known = lines.join(files, "file_name")
    known.where(~F.col("complete")).select("file_name", "line_id", "line").write.mode("errorifexists").parquet(incomplete)
    records = known.where(F.col("complete") & (F.col("line_id") > F.col("first_line")) & ~is_blank("line")
                          & ~F.col("line").startswith("#"))
    fields = F.from_csv("line", ", ".join(f"{c} string" for c in COLUMNS), {"escape": '"'})
    valid = (F.col("line").rlike(_RECORD) & F.col("_f.SK_ID_CURR").rlike(r"^[0-9]{1,18}\z") & F.col("_f.TARGET").isin("0", "1")
             & F.col("_f.AMT_CREDIT").rlike(r"^[0-9]+(\.[0-9]+)?\z") & F.col("_f.AMT_CREDIT").rlike("[1-9]"))
    checked = records.withColumn("_f", fields).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    checked.where(~F.col("_valid")).select("file_name", "line_id", "line").write.mode("errorifexists").parquet(quarantine)
    typed = [F.col(f"_f.{c}").try_cast(APPLICATION_SCHEMA[c].dataType).alias(c) for c in COLUMNS]
    checked.where("_valid").select("file_name", "first_line", *typed).write.mode("errorifexists").parquet(table)

    loaded = spark.read.parquet(table)
    rows = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
    new = (loaded.groupBy("SK_ID_CURR").agg(F.min_by("file_name", "first_line").alias("file_name"))
           .groupBy("file_name").agg(F.count(F.lit(1)).alias("new_ids")))
    added = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("loaded", "new_ids")]
    return (files.join(rows, "file_name", "left").join(new, "file_name", "left")
            .select("file_name", "complete", "records", *added))


def delivery_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files into new tables in the shared work folder and report what each added."""
    out = work_path(spark, "delivery-files")
    return load_delivery_files(read_table(spark, folder, LANDING_LINES), f"{out}/table", f"{out}/quarantine", f"{out}/incomplete")


DELIVERY_FILE_LOAD_SQL = r"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place,
                  min(line_id) OVER (PARTITION BY file_name) AS first_line
           FROM landing_lines WHERE NOT regexp_full_match(line, '[\s\pZ]*')),
r AS (SELECT *, place > 1 AND line NOT LIKE '#%' AS record,
             regexp_full_match(line, '"?[0-9]{1,18}"?,"?[01]"?(,("([^"]|"")*"|[^",][^,]*|)){2},"?[0-9]+(\.[0-9]+)?"?(,("([^"]|"")*"|[^",][^,]*|)){3}')
             AND regexp_matches(regexp_extract(line, '^[^,]*,[^,]*,("([^"]|"")*"|[^",]*),("([^"]|"")*"|[^",]*),([^,]*)', 5), '[1-9]') AS valid
      FROM l),
f AS (SELECT file_name, count(*) FILTER (record) AS records, arg_max(line, line_id) = '#rows=' || records AS complete
      FROM r GROUP BY 1),
k AS (SELECT file_name, first_line, trim(split_part(line, ',', 1), '"')::BIGINT AS id FROM r JOIN f USING (file_name)
      WHERE complete AND record AND valid),
n AS (SELECT file_name, count(*) AS new_ids FROM (SELECT id, arg_min(file_name, first_line) AS file_name FROM k GROUP BY 1) GROUP BY 1),
c AS (SELECT file_name, count(*) AS loaded FROM k GROUP BY 1)
SELECT d.file_name, coalesce(complete, false) AS complete, coalesce(records, 0)::BIGINT AS records,
       coalesce(loaded, 0)::BIGINT AS loaded, coalesce(new_ids, 0)::BIGINT AS new_ids
FROM (SELECT DISTINCT file_name FROM landing_lines) d LEFT JOIN f USING (file_name) LEFT JOIN c USING (file_name) LEFT JOIN n USING (file_name)
"""
