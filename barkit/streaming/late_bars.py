"""Alerts for tickers whose bar for a trading day hasn't arrived by midnight (UTC).

The feed arrives in the order of ``received_at``.  A day's deadline has passed
once the stream holds a message from that moment or later.  Then every
ticker that had a bar for the trading day before, but none for this one, is
reported.  What arrives afterwards doesn't change the alerts.

Between batches only the arrivals since the last trading day are kept, one row
per ticker and date.  Each batch writes its alerts and its state under its own
number, from the state of the batch before it, so a batch that runs again after
a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barkit.streaming.feed_stream import FILES_PER_BATCH, feed_stream, start_batches
from barkit.workspace import child_names, remove_own_dir

ALERTS = "name string, date date, previous_date date"
#: First arrival per ticker and date; ``decided`` is the last trading day whose deadline has passed.
ARRIVALS = "name string, date date, arrived timestamp, decided date"


def _punctual() -> F.Column:
    return F.unix_micros("arrived") < _deadline()


def _deadline() -> F.Column:
    """Midnight (UTC) after ``date``, in microseconds."""
    return (F.unix_date("date") + 1).cast("long") * 86_400_000_000


def decide(known: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts for the deadlines that ``arrived`` (name, date, received_at) passes, and the arrivals to keep.

    ``known`` holds the arrivals kept so far.
    """
    decided = known.agg(F.max("decided")).first()[0]
    now = arrived.agg(F.max(F.unix_micros("received_at"))).first()[0]
    every = known.select("name", "date", "arrived").unionByName(arrived.select("name", "date", F.col("received_at").alias("arrived")))
    if decided is not None:
        every = every.where(F.col("date") >= F.lit(decided))
    every = every.groupBy("name", "date").agg(F.min("arrived").alias("arrived"))
    # Few rows: the trading days whose deadline this batch passes, and the one before them.
    passed = every.where(_punctual() & (_deadline() <= F.lit(now)))
    days = sorted(r[0] for r in passed.select("date").distinct().collect())
    kept = every.withColumn("decided", F.lit(days[-1] if days else decided).cast("date"))
    pairs = every.sparkSession.createDataFrame(list(zip(days, days[1:], strict=False)), "previous_date date, date date")
    expected = every.withColumnRenamed("date", "previous_date").join(F.broadcast(pairs), "previous_date").where(_punctual())
    present = every.where(_punctual()).select("name", "date")
    alerts = expected.join(present, ["name", "date"], "left_anti").select("name", "date", "previous_date")
    return alerts, kept.where(F.col("decided").isNull() | (F.col("date") >= F.col("decided")))


def late_bar_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Write alerts and state below ``out_dir`` as feed files arrive in ``landing_dir``."""

    made: list[str] = []

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [int(n.removeprefix("batch=")) for n in child_names(spark, f"{out_dir}/arrivals") if n.startswith("batch=")]
        last = max((n for n in earlier if n < batch_id), default=None)
        known = spark.createDataFrame([], ARRIVALS)
        if last is not None:
            known = spark.read.schema(ARRIVALS).parquet(f"{out_dir}/arrivals/batch={last}")
        batch = batch.where(F.col("name").isNotNull()).select("name", "date", "received_at").persist()
        try:
            alerts, kept = decide(known, batch)
            alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
            kept.write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch={batch_id}")
            # Only the last state is read again, and the one before it if this batch is repeated.
            made.append(f"{out_dir}/arrivals/batch={batch_id}")
            if len(made) > 2:
                remove_own_dir(spark, made.pop(0))
        finally:
            batch.unpersist()

    return start_batches(feed_stream(spark, landing_dir, files_per_batch), check_batch, checkpoint_dir, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").select("name", "date", "previous_date")
