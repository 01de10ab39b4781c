"""Clean sale files as they land and append the kept lines to the transactions table.

The stream reads the landing folder with Structured Streaming. What has landed
is one micro-batch, or several if it is large, however many files it has, so all
cores work on it; progress is recorded in the checkpoint after each. Each
micro-batch is appended by ``foreachBatch`` into its own folder,
``batch=<id>/run-<stamp>``; Spark's committer marks a complete write with
``_SUCCESS``. A batch replayed after a stop (same id, same files) finds its
complete write and appends nothing, and readers take exactly one complete
write per batch, so every kept line is in the table exactly once and appended
lines never change. Ids are ``batch_id · 2^36 + position``, distinct across
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.cleaning import TRANSACTION_COLUMNS, CleaningRules, assign_row_ids, clean_sales
from ..sources.tables import MUTATION_COLUMNS
from ..store import list_dirs, new_run_id, path_exists

BATCH_ID_SHIFT = 1 << 36
#: Bytes of files that one micro-batch takes.
BATCH_BYTES = 16 << 30
RAW_SCHEMA = StructType([StructField(c, StringType()) for c in MUTATION_COLUMNS])


def _complete_run(spark: SparkSession, batch_dir: str) -> str | None:
    for run in list_dirs(spark, batch_dir):
        if run.rsplit("/", 1)[-1].startswith("run-") and path_exists(spark, f"{run}/_SUCCESS"):
            return run
    return None


def append_batch(batch: DataFrame, table_dir: str, batch_id: int, rules: CleaningRules = CleaningRules()) -> None:
    spark = batch.sparkSession
    batch_dir = f"{table_dir.rstrip('/')}/batch={batch_id:012d}"
    if _complete_run(spark, batch_dir) is not None:
        return
    kept = clean_sales(batch, rules)
    ided = assign_row_ids(kept, "transaction_id", start=batch_id * BATCH_ID_SHIFT + 1)
    ided.select(*TRANSACTION_COLUMNS).write.mode("errorifexists").parquet(f"{batch_dir}/run-{new_run_id()}")


def start_sales_stream(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str,
                       file_format: str = "parquet", files_per_batch: int | None = None,
                       available_now: bool = True, rules: CleaningRules = CleaningRules()) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    A micro-batch takes ``files_per_batch`` files if given, else files of ``BATCH_BYTES`` in all.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(RAW_SCHEMA).option(*most)
    stream = reader.format(file_format).load(landing)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: append_batch(df, table_dir, bid, rules))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended transactions: one complete write per micro-batch."""
    runs = [r for r in (_complete_run(spark, b) for b in list_dirs(spark, table_dir)) if r]
    if not runs:
        schema = ("transaction_id bigint, parcel_id string, transaction_date date, price_eur int, price_m2 int, "
                  "built_area_m2 int, land_area_m2 int, main_rooms int, property_type string")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*runs).select(*TRANSACTION_COLUMNS)
