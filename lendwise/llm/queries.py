"""Corpus jobs over a folder of Parquet tables, one function per job.

Each function takes a session and the folder and returns one table.  The work
is done by the operators beside this module; a job reads the tables, picks the
parameters used in production and names the columns of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (decontamination, language, packing, personal_data, phrases, quality, simhash, substring_dedup,
                          token_counts, top_k, toxicity, url_rules, whitening)
from lendwise.sources.tables import read_table


TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
URL_RULES = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "example.com", "/en/"),
             url_rules.Rule("allow", "www.example.com", "/en/"), url_rules.Rule("block", "net", "/es/"),
             url_rules.Rule("block", "net", "/fr/")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row by the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(spark: SparkSession, folder: str, docs: DataFrame, label: str, learnt: Column,
                   max_rows: int) -> DataFrame:
    """Texts with ``label``, for at most ``max_rows`` labelled ids among those to learn from.

    The ids are chosen before the join, so only their texts move.
    """
    chosen = (read_table(spark, folder, "labels").where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learnt)
              .select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows narrow rows


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ids.

    ``held_out`` marks the third whose labels were not used.
    """
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(labelled_texts(spark, folder, docs, "quality", ~held_out, quality.FIT_ROWS))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it exceeds the model's context."""
    text = F.coalesce("text", F.lit(""))
    return (documents(spark, folder)
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_counts.token_count(text, tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    host, path = url_rules.url_parts(F.col("url"))
    judged = url_rules.judge(URL_RULES, F.col("host"), F.col("path"))
    return (read_table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("judged", judged).select("page_id", "host", "path", "judged.rule", "judged.verdict"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the ids."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 4) == 2
    prototypes = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language(prototypes, F.col("text")).alias("best"))
            .select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of every document's tokens in training sequences."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by integer inner product."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return (simhash.near_duplicates(documents(spark, folder))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and a digest of the items concerned."""
    return (decontamination.contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that an earlier one has, as counts and a digest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return (substring_dedup.without_copied_passages(docs)
            .select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256")))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> dict:
    """Toxicity model learnt from three quarters of the labelled ids in ``docs``."""
    learnt = fold(F.col("doc_id"), 4) != 2
    return toxicity.fit_toxicity(docs, labelled_texts(spark, folder, docs, "toxic", learnt, toxicity.FIT_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.  ``held_out`` marks the ids whose labels were not used."""
    docs = documents(spark, folder)
    model = toxicity_model(spark, folder, docs)
    return (docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                        toxicity.toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector on the eight leading principal components, scaled to unit variance.

    Entries are scaled to integers first, which makes ``deviation`` exact; it is
    null where it doesn't fit a long.
    """
    vectors = read_table(spark, folder, "embeddings").where(top_k.is_finite(F.col("embedding")))
    numbers = F.transform(top_k.integer_vector(F.col("embedding"), 1024), lambda x: x + 100_000)
    return (whitening.whiten(vectors.select("vec_id", numbers.alias("vector")))
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain findings, and the places of all."""
    docs, kinds = documents(spark, folder), F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long")

    plain = F.filter("spans", lambda x: x["plain"])
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return (personal_data.personal_data(docs, personal_data.fit_personal_data(docs))
            .select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together more often than alone."""
    return phrases.collocations(documents(spark, folder))
