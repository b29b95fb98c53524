"""Per-ticker trailing indicators over daily bars.

Each ticker (``name``) is one series in ``date`` order, and tickers never
affect each other.  Frames count rows, not calendar days.  All window
expressions share one ``PARTITION BY name ORDER BY date`` spec, so the whole
enrichment plans as one exchange on ``name``, one sort and consecutive
window nodes.  (name, date) is unique in current bars, so a ticker's series
is bounded by the number of trading days in the span, whatever the data
volume: the number of tickers, not their length, grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions.indicators import rsi_from_means, rsi_zone
from barkit.functions.prices import PRICE_SCALE, nan_to_null, price_units, units_mean
from barkit.schemas import ENRICHED_COLUMNS, FEATURE_COLUMNS

SMA_PERIOD = 20
RSI_PERIOD = 14


def series_window(key: str = "name", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def _trailing(period: int, key: str, order: str):
    return series_window(key, order).rowsBetween(1 - period, Window.currentRow)


def _trailing_total(value: Column, period: int, key: str, order: str) -> Column:
    """Sum of a whole number over the row and its period - 1 predecessors; a null counts as 0.

    It is the series' total up to the row less the total up to the frame, so each row is added
    twice, not ``period`` times.  Whole numbers make the difference exact.
    """
    w = series_window(key, order)
    so_far = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -period))
    return F.coalesce(so_far, F.lit(0)) - F.coalesce(before, F.lit(0))


def sma_column(
    price: str = "close",
    period: int = SMA_PERIOD,
    key: str = "name",
    order: str = "date",
    price_scale: int | None = PRICE_SCALE,
) -> Column:
    """Mean of the non-null prices among the row and its period - 1 predecessors."""
    if price_scale is None:
        return F.avg(nan_to_null(price)).over(_trailing(period, key, order))
    present = nan_to_null(price).isNotNull().cast("long")
    return units_mean(
        _trailing_total(price_units(price, price_scale), period, key, order),
        _trailing_total(present, period, key, order),
        price_scale,
    )


def sma(
    df: DataFrame,
    period: int = SMA_PERIOD,
    price: str = "close",
    key: str = "name",
    order: str = "date",
    out: str = "sma",
    price_scale: int | None = PRICE_SCALE,
) -> DataFrame:
    """Add the simple moving average of ``price`` over the last ``period`` rows.

    At a series' start the frame is shorter, so the first value equals the
    first price.  A null price takes a slot but is left out of the mean; an
    all-null frame gives null.
    """
    return df.withColumn(out, sma_column(price, period, key, order, price_scale))


def price_change(
    df: DataFrame, price: str = "close", key: str = "name", order: str = "date", out: str = "change"
) -> DataFrame:
    """Add ``price`` minus the previous row's price; null on a first row or next to a null."""
    value = nan_to_null(price)
    return df.withColumn(out, value - F.lag(value).over(series_window(key, order)))


def gain_loss(
    df: DataFrame, price: str = "close", key: str = "name", order: str = "date"
) -> DataFrame:
    """Add change, gain and loss: gain - loss = change wherever change is not null."""
    out = price_change(df, price, key, order)
    return out.withColumns(
        {
            "gain": F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0.0)),
            "loss": F.when(F.col("change") < 0, -F.col("change")).otherwise(F.lit(0.0)),
        }
    )


def rsi(
    df: DataFrame,
    period: int = RSI_PERIOD,
    price: str = "close",
    key: str = "name",
    order: str = "date",
    out: str = "rsi",
    price_scale: int | None = PRICE_SCALE,
) -> DataFrame:
    """Add the relative strength index with simple means over the last ``period`` rows.

    avg_gain and avg_loss are the means of gain and loss over the frame,
    where every row counts (a null change counts as 0 for both).  rsi is
    100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)): 0 on a first row or a
    flat frame, just under 100 on a rising frame.
    """
    w = series_window(key, order)
    if price_scale is None:
        step = nan_to_null(price) - F.lag(nan_to_null(price)).over(w)
    else:
        units = price_units(price, price_scale)
        step = units - F.lag(units).over(w)
    staged = df.withColumn("_step", step)
    up = F.when(F.col("_step") > 0, F.col("_step")).otherwise(F.lit(0))
    down = F.when(F.col("_step") < 0, -F.col("_step")).otherwise(F.lit(0))
    if price_scale is None:
        frame = _trailing(period, key, order)
        avg_gain, avg_loss = F.avg(up).over(frame), F.avg(down).over(frame)
    else:
        n = F.least(F.row_number().over(w), F.lit(period))
        avg_gain = _trailing_total(up, period, key, order) / n / F.lit(float(price_scale))
        avg_loss = _trailing_total(down, period, key, order) / n / F.lit(float(price_scale))
    return staged.withColumn(out, rsi_from_means(avg_gain, avg_loss)).drop("_step")


def with_indicators(
    bars: DataFrame,
    sma_period: int = SMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
    price_scale: int | None = PRICE_SCALE,
) -> DataFrame:
    """Append ``sma`` and ``rsi`` to every bar, keeping every row and no helper column."""
    out = sma(bars, sma_period, price_scale=price_scale)
    return rsi(out, rsi_period, price_scale=price_scale)


def enriched(bars: DataFrame, **kwargs) -> DataFrame:
    """Indicator rows in the enriched column order: date, open, ..., name, sma, rsi."""
    return with_indicators(bars.select(*ENRICHED_COLUMNS[:7]), **kwargs).select(*ENRICHED_COLUMNS)


def above_sma(df: DataFrame, price: str = "close", average: str = "sma") -> DataFrame:
    """Rows whose price is strictly above its moving average; nulls fail the test."""
    return df.where(F.col(price) > F.col(average))


def with_rsi_zone(df: DataFrame, rsi_col: str = "rsi", out: str = "zone") -> DataFrame:
    return df.withColumn(out, rsi_zone(rsi_col))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where none of the feature columns is null."""
    return df.dropna(how="any", subset=columns or FEATURE_COLUMNS)
