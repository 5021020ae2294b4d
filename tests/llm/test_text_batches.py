"""Whole texts reach Python a few MB at a time."""

import pyarrow as pa

from drillyard.session import small_text_batches


def test_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    small_text_batches(spark)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) as text")  # 30 MB
    found = [r.bytes for r in texts.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 9 * 2**20
