"""The supervised table of next-day close and its feature preparation.

Indicators are computed on all current bars first; incomplete rows are
dropped next, and only then is each row given the close of the ticker's next
remaining row as its target.  A dropped row therefore still feeds its
neighbours' indicators, and the target skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.functions.split import SPLIT_SEED, TEST_SHARE_BASIS_POINTS, is_test_row
from barkit.operators.indicators import drop_incomplete, series_window
from barkit.schemas import ENRICHED_COLUMNS, FEATURE_COLUMNS


def with_next_close(df: DataFrame, price: str = "close", out: str = "target") -> DataFrame:
    """Add the next row's price within the ticker; null on its last row."""
    return df.withColumn(out, F.lead(price).over(series_window()))


def supervised(indicators: DataFrame) -> DataFrame:
    """Complete rows with the ticker's next complete close as target; last rows dropped."""
    complete = drop_incomplete(indicators.select(*ENRICHED_COLUMNS))
    return with_next_close(complete).where(F.col("target").isNotNull())


def with_target_year(indicators: DataFrame) -> DataFrame:
    """The supervised rows with ``year``, that of the row, and ``known_in``, that of the bar its target comes from."""
    complete = drop_incomplete(indicators.select(*ENRICHED_COLUMNS))
    dated = with_next_close(with_next_close(complete), "date", "_next_date").where(F.col("target").isNotNull())
    return dated.withColumns({"year": F.year("date"), "known_in": F.year("_next_date")}).drop("_next_date")


def feature_array(columns: list[str] | None = None) -> F.Column:
    """The feature list in model order, all as doubles."""
    return F.array(*[F.col(c).cast("double") for c in (columns or FEATURE_COLUMNS)])


def feature_vectors(rows: DataFrame) -> DataFrame:
    return rows.select("name", "date", feature_array().alias("features"), F.col("target").alias("label"))


def scaler_stats(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per feature: 1-based position, name, mean and population standard deviation.

    One aggregation over all rows (partial per task, merged once), then one
    output row per feature.
    """
    cols = columns or FEATURE_COLUMNS
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    )
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("feature"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("f")
    ).select("f.*")


def scaled_features(rows: DataFrame, stats: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(feature - mean) / std per position; where std is 0 the value is feature - mean.

    ``stats`` has one row per feature, a table bounded by the number of
    features, so its values are fetched once and applied as literals, the
    way a fitted scaler model holds them.
    """
    cols = columns or FEATURE_COLUMNS
    fitted = {r["position"]: (r["mean"], r["std"]) for r in stats.collect()}
    scaled = []
    for i, c in enumerate(cols):
        mean, std = fitted[i + 1]
        centred = F.col(c).cast("double") - F.lit(mean)
        scaled.append(centred / F.lit(std) if std else centred)
    return rows.select("name", "date", F.array(*scaled).alias("scaled"))


def with_split(
    rows: DataFrame,
    seed: int = SPLIT_SEED,
    test_basis_points: int = TEST_SHARE_BASIS_POINTS,
) -> DataFrame:
    """Add ``is_test`` by the repeatable hash split of (name, date)."""
    return rows.withColumn("is_test", is_test_row(F.col("name"), F.col("date"), seed, test_basis_points))
