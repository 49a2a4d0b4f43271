"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
its predecessor kept and the folder of tables, and returns a table that is
written before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import decontamination, packing, simhash, substring_dedup, toxicity
from lendwise.llm.names import unused_name
from lendwise.llm.queries import TOXIC_FROM, documents, tokenizer_file, toxicity_model
from lendwise.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    model = toxicity_model(spark, folder, docs)
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key that sorts by id, rows without one last, and the name of its column.

    Ids may be null or repeated.  The table is written, so every reader sees the same keys.
    """
    name = unused_name(docs, "row_key")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return Scratch(spark, "rows").write(docs.withColumn(name, key))[0], name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows, key = with_row_key(spark, docs)
    first = simhash.near_duplicates(rows, key).where(F.col(key)["row"] == F.col("component_id")["row"]).select(key)
    return rows.join(first, key, "left_semi").select(docs.columns)


def cut_copied_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of an earlier one; a document that was nothing else goes."""
    rows, key = with_row_key(spark, docs)
    copied = unused_name(rows, "copied")
    found = substring_dedup.with_copied_windows(rows, copied, key)
    changed = F.col(copied).isNotNull()
    # Only the texts that change are sent to be cut.
    found = found.withColumn(copied, substring_dedup.cut(F.when(changed, F.col("text")), F.col(copied)))
    changed, kept = F.col(copied)["n_removed"] > 0, F.col(copied)["kept"]
    return (found.where(~changed | (kept != ""))
            .withColumn("text", F.when(changed, kept).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    rows, key = with_row_key(spark, docs)
    leaks = decontamination.contamination(rows, benchmark, key).where("n_hit > 0").select(key)
    return rows.join(leaks, key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Placement of the remaining documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("copied passages", cut_copied_passages),
          ("benchmark leaks", drop_contaminated), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    scratch, docs, earlier = Scratch(spark, "pipeline"), documents(spark, folder), None
    for _, stage in STAGES:
        docs, path = scratch.write(stage(spark, docs, folder))
        if earlier:
            scratch.drop(earlier)
        earlier = path
    return docs
