"""Functions of whole texts over Arrow batches.

Texts differ a lot in length, so batches are bounded by their bytes, and only a few texts at a time
become Python objects. Both bound the memory of an executor and its workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 256

#: Spark's own bound is 64 MB, which an executor holds several times for each running task.
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Send texts to this session's Python workers in small batches, unless the session sets a bound itself."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def text_function(compute: Callable[[list[str | None]], list], returns: str, result: pa.DataType):
    """A column function that gives ``compute`` the texts of a column in small lists.

    ``returns`` and ``result`` name the type of the results for Spark and for Arrow.
    """

    @F.arrow_udf(returns)
    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [pa.array(compute(batch.slice(first, TEXTS_AT_ONCE).to_pylist()), result)
                     for first in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], result)
        pa.default_memory_pool().release_unused()

    return apply
