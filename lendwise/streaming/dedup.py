"""Emit each distinct text line once while list files stream in.

Spark's streaming deduplication keeps every line seen so far in the
checkpoint's state store (use the RocksDB provider for large sets) and
passes a line on only the first time it arrives.  The file sink makes the
output exactly once across restarts.

Streaming deduplication has no map-side combine, so every copy of a very
frequent line would reach the one task that owns it.  Copies that stand in
one batch of some thousand rows are therefore dropped where they are read,
which needs no state of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# Partitions of the seen lines, fixed when a stream first starts.  Choose them so that one holds a few million lines.
STATE_PARTITIONS = 32


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0).unique()], names=batch.schema.names)


def first_arrivals(stream: DataFrame, line: str = "line") -> DataFrame:
    """Each distinct ``line`` value once, compared as exact text."""
    lines = stream.select(line)
    return lines.mapInArrow(_without_copies, lines.schema).dropDuplicates([line])


def distinct_lines_writer(lines: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    return (lines.writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint))


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
