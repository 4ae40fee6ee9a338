"""Maintain a table of current shortage alerts from monthly rates that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepanel.columns import CITY_CODE, MONTH, RATE, SERIES_KEY
from carepanel.plans.features import is_shortage
from carepanel.plans.panel import SHORTAGE_RATE, with_month_start
from carepanel.session import materialize
from carepanel.sources.lake import Lake
from carepanel.streaming.runner import read_input_stream, start_stream

# Alerts are sharded by city so that a micro-batch rewrites only the affected shards.
# The shard count must not change for the lifetime of the table.
ALERT_SHARDS = 16


def aggregate_alert_state(
    rates_df: DataFrame, threshold: float = SHORTAGE_RATE
) -> DataFrame:
    """Compute the latest rate, current shortage flag and shortage history for each series.

    When streaming, these values are the only state kept per series, and no aggregate depends on arrival order.
    """
    is_below_threshold = is_shortage(RATE, threshold)
    return (
        with_month_start(rates_df.filter(F.isnotnull(RATE)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(MONTH).alias("last_month"),
            F.max_by(RATE, MONTH).alias("last_rate"),
            F.max_by(is_below_threshold, MONTH).alias("alert"),
            F.count("*").alias("n_months"),
            F.count_if(is_below_threshold).alias("n_months_below"),
            F.min(F.when(is_below_threshold, F.col(MONTH))).alias("first_month_below"),
        )
    )


def start_alerts_stream(
    rates_df: DataFrame,
    lake: Lake,
    threshold: float = SHORTAGE_RATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the state of each series changed by a micro-batch into the alerts table."""

    def upsert_batch(batch_df: DataFrame) -> None:
        sharded_df = batch_df.withColumn(
            "shard", F.pmod(F.hash(CITY_CODE), F.lit(ALERT_SHARDS))
        )
        lake.shortage_alerts.upsert(materialize(sharded_df), SERIES_KEY)

    return start_stream(
        aggregate_alert_state(rates_df, threshold),
        upsert_batch,
        lake.stream_checkpoint("alerts"),
        interval,
    )


def read_current_alerts(lake: Lake) -> DataFrame:
    """Read the alerts table. The result is empty if no rates have arrived yet."""
    return lake.shortage_alerts.read_partitions().drop("shard")


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available monthly rates and return the current shortage alert for each series."""
    lake = Lake.scratch(spark)
    start_alerts_stream(
        read_input_stream(spark, data_dir, "rate_history"), lake
    ).awaitTermination()
    return read_current_alerts(lake)
