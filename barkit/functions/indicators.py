"""Column expressions for indicator formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RSI guard against a zero mean loss, as in the formula the indicators follow.
RSI_EPSILON = 1e-10
# RSI thresholds: above 70 is overbought, below 30 oversold, else neutral.
OVERBOUGHT = 70.0
OVERSOLD = 30.0


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)); 0 for a flat frame."""
    return F.lit(100.0) - F.lit(100.0) / (
        F.lit(1.0) + avg_gain / (avg_loss + F.lit(RSI_EPSILON))
    )


def rsi_zone(rsi: str | Column = "rsi") -> Column:
    """'overbought' above 70, 'oversold' below 30, else 'neutral'; null stays null."""
    r = F.col(rsi) if isinstance(rsi, str) else rsi
    return (
        F.when(r > F.lit(OVERBOUGHT), F.lit("overbought"))
        .when(r < F.lit(OVERSOLD), F.lit("oversold"))
        .when(r.isNotNull(), F.lit("neutral"))
    )
