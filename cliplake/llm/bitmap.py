"""A broadcast bitmap that filters a scan by document ID, avoiding a join that would shuffle all texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cliplake.llm.tasks import map_column

BITS_PER_ID = 32
MAX_BYTES = 2**25


class IdBitmap:
    """A single-hash Bloom filter over a table's ``doc_id`` values. It has false positives but no false negatives.

    Its size is capped at ``MAX_BYTES``, beyond which the false positive rate grows with the number of IDs.
    """

    def __init__(self, ids: DataFrame) -> None:
        self.rows = ids.count()
        self._longs = min(self.rows * BITS_PER_ID // 64 + 1, MAX_BYTES // 8)
        bits_by_word = ids.select(self.spot()).groupBy(expr("spot div 64"))
        nonzero_words = bits_by_word.agg(expr("bit_or(1L << int(spot % 64))")).toArrow()
        bitmap = np.zeros(self._longs, np.int64)
        bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._marks = ids.sparkSession.sparkContext.broadcast(bitmap)

    def spot(self) -> Column:
        """Return the bit index that each row's ``doc_id`` hashes to."""
        return pmod(xxhash64(col("doc_id").cast("long")), lit(64 * self._longs)).alias(
            "spot"
        )

    def passes(self, bit_indices: pa.Array) -> pa.Array:
        indices = bit_indices.to_numpy()
        return pa.array(self._marks.value[indices >> 6] >> (indices & 63) & 1 == 1)

    def may_hold(self) -> Column:
        """Apply :meth:`passes` to each row's ``doc_id``, without sending any other column out of the JVM."""
        return map_column(SparkSession.active(), self.passes, self.spot(), "boolean")
