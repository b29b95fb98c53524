"""The vendor bar feed and the current bars table derived from it.

The feed holds one message per daily bar in arrival order.  A message can be
delivered twice as an exact copy, and a (name, date) can receive later
corrections.  The current bars table keeps, for each (name, date), the
message with the latest ``received_at`` (ties: the larger ``feed_id``).

The merge is one sort aggregation on (name, date) with ``max_by``: Spark
combines messages map-side before the shuffle, so many copies or corrections
of one bar collapse before they travel, and no key can pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.functions.prices import nan_to_null
from barkit.schemas import CURRENT_BAR_COLUMNS, FEED, PRICE_COLUMNS

_FEED_COLUMNS = [f.name for f in FEED.fields]


_UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Etc/UCT", "UCT", "Zulu"}


def utc_instant(df: DataFrame, column: str) -> F.Column:
    """The column as an instant; a stored time without a zone is taken as UTC."""
    kind = df.schema[column].dataType.typeName()
    if kind == "timestamp_ntz":
        zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        if zone in _UTC_ZONES:
            # Reading the wall clock in a UTC session already gives the UTC instant.
            return F.col(column).cast("timestamp")
        return F.expr(
            f"make_timestamp(year({column}), month({column}), day({column}), "
            f"hour({column}), minute({column}), extract(SECOND FROM {column}), 'UTC')"
        )
    return F.col(column).cast("timestamp")


def typed_feed(raw: DataFrame) -> DataFrame:
    """Feed rows with the declared column types; received_at is taken as UTC."""
    return raw.select(
        *[
            (utc_instant(raw, c) if c == "received_at" else F.col(c).cast(FEED[c].dataType)).alias(c)
            for c in _FEED_COLUMNS
        ]
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored bar feed (Parquet) with the declared types."""
    return typed_feed(spark.read.parquet(path))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: rows equal in all columns count once (NaN equals NaN, null equals null).

    A distinct over all columns plans as a hash aggregation with every column
    as key and no buffer, so each task drops its own copies before the
    shuffle and a large group of copies never reaches one task whole.
    """
    return feed.select(*_FEED_COLUMNS).distinct()


def latest_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (name, date) with the winning message; NaN prices become null.

    ``columns`` names the columns to return; the scan reads no others but the
    four that decide the winner.

    Works on raw feed rows and on a union of stored current bars with new
    messages alike, which makes it the upsert step as well: a stored row is
    replaced only by a message with a later (received_at, feed_id).

    ``max_by`` over string-bearing structs plans as a sort aggregation: each
    task sorts its split and keeps one message per key before the shuffle.
    That map-side combine is what keeps a key with very many copies or
    corrections from landing in one task.
    """
    columns = columns or CURRENT_BAR_COLUMNS
    payload = [c for c in columns if c not in ("name", "date")]
    bars = messages.where(F.col("name").isNotNull()).groupBy("name", "date")
    if not payload:
        return messages.where(F.col("name").isNotNull()).select(*columns).distinct()
    winner = bars.agg(
        F.max_by(F.struct(*payload), F.struct(F.col("received_at"), F.col("feed_id"))).alias("m")
    )
    values = {c: F.col(c) if c not in payload else F.col(f"m.{c}") for c in columns}
    return winner.select(*[(nan_to_null(v) if c in PRICE_COLUMNS else v).alias(c) for c, v in values.items()])


def current_bars(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current bars of a feed: one row per (name, date) of a non-null name."""
    return latest_messages(feed, columns)
