"""Exponentially smoothed indicators: the average and the RSI that most traders use.

Each value depends on the one before it, without end, which no window frame
expresses.  A ticker's series is bounded by the trading days, so it is smoothed in
one task, in whole columns, and Spark spreads the tickers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from barkit.functions.indicators import rsi_from_means
from barkit.operators.indicators import RSI_PERIOD, SMA_PERIOD

SMOOTHED = "name string, date date, close double, ema double, _gain double, _loss double"


def smoothed_indicators(bars: DataFrame, ema_period: int = SMA_PERIOD, rsi_period: int = RSI_PERIOD) -> DataFrame:
    """Each bar's exponential average ``ema`` and Wilder's ``rsi``.

    A close has the weight 2 / (period + 1) in the average, which begins with the
    ticker's first close.  Gains and losses have the weight 1 / period and begin with the
    first change, so the first row has no RSI.  A bar without a close repeats the last
    values, and the next change is taken from the last close before it.
    """

    def smooth(ticker: pd.DataFrame) -> pd.DataFrame:
        ticker = ticker.sort_values("date", ignore_index=True)
        known = ticker["close"].dropna().astype(float)
        change = known.diff().iloc[1:]
        out = ticker[["name", "date", "close"]].copy()
        out["ema"] = known.ewm(span=ema_period, adjust=False).mean()
        out["_gain"] = change.clip(lower=0).ewm(alpha=1 / rsi_period, adjust=False).mean()
        out["_loss"] = (-change).clip(lower=0).ewm(alpha=1 / rsi_period, adjust=False).mean()
        smoothed = ["ema", "_gain", "_loss"]
        out[smoothed] = out[smoothed].ffill()
        return out

    found = bars.select("name", "date", "close").groupBy("name").applyInPandas(smooth, SMOOTHED)
    return found.select("name", "date", "close", "ema", rsi_from_means(found["_gain"], found["_loss"]).alias("rsi"))
