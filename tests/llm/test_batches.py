"""How rows reach Python when a table is written."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from isobar.llm.common import BATCH_BYTES, materialize


def test_batches_are_bounded_by_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), F.when(F.col("id") == 7, 3 * BATCH_BYTES).otherwise(10_000)).alias("text"))
    got = materialize(texts.mapInArrow(sizes, "n long, size long"), "batch-sizes").collect()
    assert sum(r.n for r in got) == 3000 and len(got) > 7
    assert all(r.size < 1.1 * BATCH_BYTES for r in got if r.size < 3 * BATCH_BYTES)
    assert spark.conf.get(name) == before
