"""Library-specific Spark config keys, available to every operator and job through the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Maximum driver memory, in bytes, for a vocabulary or a model's parameters.
MAX_MODEL_BYTES_SETTING = "spark.growthloom.maxModelBytes"
# Whether CSV values may contain line breaks (true or false). If unset, large files are scanned to detect them.
CSV_LINE_BREAKS_SETTING = "spark.growthloom.csv.lineBreaks"
# Comma-separated list of tables whose files store the key in an unnamed first column.
INDEX_AS_KEY_SETTING = "spark.growthloom.csv.indexAsKey"

_DEFAULT_MODEL_BYTES = 2**30


def check_memory_limit(spark: SparkSession, required_bytes: int, purpose: str) -> None:
    """Raise MemoryError if ``required_bytes`` exceeds the configured limit for driver-side data."""
    limit = int(spark.conf.get(MAX_MODEL_BYTES_SETTING, str(_DEFAULT_MODEL_BYTES)))
    if required_bytes > limit:
        raise MemoryError(
            f"{purpose} would take {required_bytes:,} bytes, but {MAX_MODEL_BYTES_SETTING} is {limit:,}"
        )
