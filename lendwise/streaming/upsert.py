"""Keep the latest version of each application while records stream in.

Each micro-batch is merged into an application table by id (see
:mod:`lendwise.plans.application_table`) under a batch id made of the
checkpoint and the micro-batch number, so a micro-batch replayed after a
failure replaces itself.  The table keeps every delivered version, which makes the result independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lendwise.plans import application_table


def _merge_into(root: str, tag: str, buckets: int = application_table.BUCKETS) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        application_table.merge_batch(batch.sparkSession, root, batch, f"{tag}#{batch_id}", buckets)
    return merge


def upsert_writer(stream: DataFrame, root: str, checkpoint: str,
                  buckets: int = application_table.BUCKETS) -> DataStreamWriter:
    """Merge every micro-batch of application rows into the table at ``root``, which keeps its number of ``buckets``."""
    tag = checkpoint.rstrip("/")
    return stream.writeStream.foreachBatch(_merge_into(root, tag, buckets)).option("checkpointLocation", checkpoint)
