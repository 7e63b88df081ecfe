"""Population z-scores of the measures (the deviation divides by n, not n - 1).

MLlib's StandardScaler divides by n - 1 and does not centre by default, so
the statistics are computed here with one aggregate.  A measure whose values
are all equal gets scale 1.0 and z exactly 0: equality is decided by
min == max, because a floating mean of equal values can drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.schema import MEASURES


def fit_statistics(rows: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row per measure: feature, position, n, mean, scale.  One pass, partial aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, m in enumerate(measures):
        aggs += [
            F.avg(m).alias(f"mean_{i}"),
            F.stddev_pop(m).alias(f"sd_{i}"),
            F.min(m).alias(f"min_{i}"),
            F.max(m).alias(f"max_{i}"),
        ]
    wide = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("feature"),
            F.lit(i).alias("position"),
            F.col("n"),
            F.col(f"mean_{i}").alias("mean"),
            F.when(F.col(f"min_{i}") == F.col(f"max_{i}"), F.lit(1.0))
            .otherwise(F.col(f"sd_{i}"))
            .alias("scale"),
            (F.col(f"min_{i}") == F.col(f"max_{i}")).alias("constant"),
        )
        for i, m in enumerate(measures)
    ]
    return wide.select(F.inline(F.array(*entries)))


class Scaler:
    """Fitted means and scales, small enough to hold on the driver (one per measure)."""

    def __init__(self, measures: list[str], means: list[float], scales: list[float], constant: list[bool], n: int):
        self.measures = measures
        self.means = means
        self.scales = scales
        self.constant = constant
        self.n = n

    @classmethod
    def fit(cls, rows: DataFrame, measures: list[str] = MEASURES) -> "Scaler":
        stats = sorted(fit_statistics(rows, measures).collect(), key=lambda r: r["position"])
        if not stats or stats[0]["n"] == 0:
            raise ValueError("no usable rows to fit the scaler")
        return cls(
            measures,
            [r["mean"] for r in stats],
            [r["scale"] for r in stats],
            [bool(r["constant"]) for r in stats],
            int(stats[0]["n"]),
        )

    def z_column(self):
        """Array column of z-scores in measure order."""
        parts = []
        for m, mean, scale, const in zip(self.measures, self.means, self.scales, self.constant):
            parts.append(F.lit(0.0) if const else (F.col(m) - F.lit(mean)) / F.lit(scale))
        return F.array(*parts)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m, i, self.n, mean, scale) for i, (m, mean, scale) in enumerate(zip(self.measures, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, position int, n bigint, mean double, scale double")


def standardize(rows: DataFrame, scaler: Scaler, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``z`` (array of z-scores) plus the ``keep`` columns."""
    keep = keep if keep is not None else ["Property_ID"]
    return rows.select(*keep, scaler.z_column().alias("z"))
