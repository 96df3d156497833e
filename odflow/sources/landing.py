"""Landing folder of raw reading files, read as a stream in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw readings as delivered: text where the source is text, plus the load time of each row.
RAW_READINGS_SCHEMA = (
    "sensor_serial string, address string, direction string, traffic_time string, latitude string, "
    "longitude string, plate string, speed double, speed_limit double, loaded_at timestamp_ntz"
)


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw readings of the Parquet files landing in ``landing_dir``, as a streaming DataFrame.

    Spark's file source takes new files in order of modification time, oldest first, and at
    most ``files_per_trigger`` per micro-batch; it records in its checkpoint which files each
    batch took, so a restarted query neither skips nor repeats a file. Files of any age are
    accepted: readings may land long after their time. Subfolders named ``key=value`` are read
    recursively.
    """
    return (
        spark.readStream.schema(RAW_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .option("maxFileAge", "36500d")
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
