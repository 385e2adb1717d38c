"""Reading a delivered table as a stream and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tablework.sources.schemas import raw_schema
from tablework.sources.store import append_next, compact_log, read_log


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 files_per_trigger: int = 1) -> DataFrame:
    """Files of raw table ``name`` in ``folder`` as a stream, oldest file first.

    The table is one file ``<name>.parquet`` or a folder of that name. With
    ``glob`` its files are instead those in ``folder`` whose names match.
    """
    stream = spark.readStream.schema(raw_schema(name)).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        return stream.option("pathGlobFilter", glob).parquet(folder)
    # A path with a pattern may name a file as well as a folder of files.
    return stream.parquet(f"{folder}/{name}.parque[t]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything delivered so far, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# The log of a stream's rows below its folder, and the column that numbers its micro-batches.
ROWS, DELIVERY = "rows", "delivery"


def collected(rows: DataFrame, root: str) -> DataFrame:
    """Append the rows of a stream that arrived since the last call to a log below ``root``; return its rows.

    Each micro-batch is added once, however often the stream is stopped and started
    again. After ``compact_collected`` the rows returned are those that still counted
    then, and all since.
    """
    def append(batch: DataFrame, number: int) -> None:
        append_next(batch, number, DELIVERY, root, ROWS)

    run_available(rows.writeStream.foreachBatch(append), f"{root}/checkpoint")
    return read_log(rows.sparkSession, _log_schema(rows.schema), root, ROWS).drop(DELIVERY)


def _log_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(DELIVERY, LongType())])


def compact_collected(spark: SparkSession, schema: StructType, root: str, current: Callable[[DataFrame], DataFrame]) -> None:
    """Keep only the rows that ``current`` picks from all that a stream collected below ``root`` so far.

    ``schema`` is that of the stream's rows. The next reads start from them.
    """
    compact_log(spark, _log_schema(schema), DELIVERY, (1 << 63) - 1, root, ROWS, current)
