"""The stages of the corpus pipeline, on small texts made up for these tests."""

import random
import time
from pathlib import Path
import pyarrow as pa
from pyspark.sql import functions as F

from cinelake.llm import vectors
from cinelake.llm.batches import SLICE_BYTES
from cinelake.llm.storage import stored


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        assert vectors.nearest_neighbours(rows, rows).collect() == []


def test_stored_rows_leave_no_shuffle_files(spark):
    local = Path(spark.conf.get("spark.local.dir", "/tmp"))
    shuffles = lambda: {f for folder in local.glob("blockmgr-*") for f in folder.glob("*/shuffle_*")}
    before = shuffles()
    rows = stored(spark.range(1000).repartition(3, "id"), "test-shuffle")
    for _ in range(50):  # Spark removes them in the background.
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before and rows.count() == 1000


def test_python_gets_long_texts_in_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    batches = stored(texts.mapInArrow(sizes, "n long, bytes long"), "test-batches").collect()
    assert sum(b.n for b in batches) == 3000 and max(b.bytes for b in batches) <= SLICE_BYTES + 20_000
