"""Keep the cleaned metadata table current while metadata lines stream in.

Each micro-batch is merged into the lines that cleaning keeps by taking, per id, the smallest line under the
keep order, which is order-independent, so late lines that should win do win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dermalake.streaming.cleaned_table import merge_lines, read_cleaned

__all__ = ["read_cleaned", "start_clean_stream"]


def start_clean_stream(stream: DataFrame, checkpoint: str, state_root: str, cleaned_root: str,
                       available_now: bool = True) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, state_root, cleaned_root, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
