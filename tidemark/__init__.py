"""tidemark: Spark jobs for device telemetry.

Decodes framed Avro readings from a message log, lands them in a day-partitioned raw table
(batch backfill, resumable restart or checkpointed stream), routes malformed and out-of-range
messages to a dead-letter output, rolls accepted readings up per minute, and runs data-quality
checks over the raw table. A seeded generator builds dirty test feeds at any size.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
except the Avro codec, which runs as vectorized Arrow UDFs; the same code serves batch reads and
Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (the Arrow codec) carry this package's code with them, so executors need not
# have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
