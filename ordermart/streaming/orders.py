"""Structured Streaming jobs fed by raw order rows arriving as files.

Both jobs keep their progress in a checkpoint folder, so a stopped job restarts where it
stopped, and neither uses a watermark: an order arriving long after later-purchased orders is
still counted, never dropped as late.

* :func:`start_fact_sales_stream` joins each micro-batch of orders to the order items table and
  appends the fact rows to a Parquet sink. The file sink commits each batch exactly once. With
  the items stored bucketed by ``order_id`` (:func:`items_by_order`), a micro-batch shuffles
  only its own orders.
* :func:`start_daily_order_counts` keeps running counts per purchase date in the state store
  and republishes the complete counts table after every micro-batch; rerunning a batch after a
  failure republishes the same rows, so nothing is double counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.marts import fact_sales
from ordermart.operators.staging import stage
from ordermart.sources.catalog import Warehouse


def read_order_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order rows as a stream of the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def items_by_order(warehouse: Warehouse, stg_order_items: DataFrame, buckets: int, relation: str = "order_items_by_order") -> DataFrame:
    """The items table stored bucketed by ``order_id`` for the stream-static join.

    Each micro-batch then shuffles only its own orders; the items are read in place, already
    partitioned by the join key. Choose ``buckets`` so one bucket is a few hundred megabytes, and
    at least ``spark.sql.shuffle.partitions``: with fewer buckets Spark shuffles both sides.
    """
    return warehouse.publish_bucketed(stg_order_items, relation, "order_id", buckets)


def fact_sales_from_stream(raw_orders_stream: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Fact rows of each arriving order: a stream-static inner join with the items table."""
    return fact_sales(stg_order_items, stage("stg_orders", raw_orders_stream))


def start_fact_sales_stream(
    raw_orders_stream: DataFrame,
    stg_order_items: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the fact rows of arriving orders to the Parquet table at ``sink_path``."""
    writer = (
        fact_sales_from_stream(raw_orders_stream, stg_order_items)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_order_counts(raw_orders_stream: DataFrame) -> DataFrame:
    """Running ``(purchase_date, n_orders, n_delivered, n_canceled)`` over the stream."""
    orders = stage("stg_orders", raw_orders_stream)
    return orders.groupBy(F.to_date("purchase_ts").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("n_delivered"),
        F.count_if(F.col("order_status") == "canceled").alias("n_canceled"),
    )


def start_daily_order_counts(
    raw_orders_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    relation: str = "daily_order_counts",
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain table ``relation`` with the running counts, republished after each micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.publish_table(batch, relation)

    writer = (
        daily_order_counts(raw_orders_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
