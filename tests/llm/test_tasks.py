"""Tests for the size of Arrow batches sent to Python tasks."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from feedgauge.llm.tasks import BATCH_BYTES, BATCH_BYTES_KEY, configure_arrow_batch_size


def test_batches_respect_byte_limit_and_preserve_row_count(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)]})

    session, text_bytes = spark.newSession(), 4000
    configure_arrow_batch_size(session)
    texts_df = session.range(3000, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x")
    )
    row_counts = [
        row.texts
        for row in texts_df.mapInArrow(count_batch_rows, "texts long").collect()
    ]
    assert (
        sum(row_counts) == 3000
        and max(row_counts) * text_bytes <= BATCH_BYTES + text_bytes
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "12345")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_KEY) == "12345"
