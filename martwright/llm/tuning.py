"""Session settings for jobs that process long texts in Python workers."""

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below the chunk size, so that neither the JVM nor a worker buffers more text than is being processed.
_ARROW_BATCH_BYTES = 7 << 20

# Vectorised code allocates and frees tens of megabytes per chunk. By default, glibc and Arrow release that memory to
# the operating system each time, and on a virtual machine the resulting page faults can cost more than the computation.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}


def tune_for_text_processing(spark: SparkSession) -> None:
    """Configure small Arrow batches and memory reuse for Python workers, without overriding existing settings.

    This affects performance only, not results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _ARROW_BATCH_BYTES)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
