"""Report jobs over the segmented listings S: summaries, points, distributions, KPIs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.numeric import nan_to_null
from tierlens.operators import geo, order_stats, reports, versions
from tierlens.operators.importance import rank_importance as rank_importance_op
from tierlens.operators.importance import segment_importance as segment_importance_op
from tierlens.operators.sizing import materialize, scratch_path
from tierlens.plans.tier_jobs import SEGMENTED_CTE, segmented_listings
from tierlens.schema import ALL, LISTING_COLUMNS, SEGMENTED_COLUMNS, SELECTIONS
from tierlens.sources import segmented_csv
from tierlens.plans.run_jobs import PARSED_RECORDS_CTE
from tierlens.sources.run_records import read_run_records
from tierlens.sources.tables import load


def filter_segment(spark: SparkSession, data_dir: str, selection: str = ALL) -> DataFrame:
    """Segmented rows of one tier, or every row (null tiers included) for ``All``."""
    seg = segmented_listings(spark, data_dir)
    return reports.filter_segment(seg, selection).select(
        "Property_ID", "Ward", "Sale_Price_INR", "Price_per_SqFt", "Investment_Yield_Pct", "Cluster_ID", "Cluster_Label"
    )


FILTER_SEGMENT_SQL = f"""WITH {SEGMENTED_CTE}
SELECT Property_ID, Ward, Sale_Price_INR, Price_per_SqFt, Investment_Yield_Pct, Cluster_ID, Cluster_Label FROM s"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier over the whole segmented table: count and five means at 2 decimals."""
    return reports.segment_profile(segmented_listings(spark, data_dir))


def _m(c: str) -> str:
    return f"avg({c}) FILTER (WHERE NOT isnan({c}))"


def _r2(e: str) -> str:
    return f"round_even(({e}) * 100, 0) / 100"


SEGMENT_PROFILE_SQL = f"""WITH {SEGMENTED_CTE}
SELECT Cluster_Label, count(Property_ID)::BIGINT AS Count,
       {_r2(_m('Price_per_SqFt'))} AS Avg_Price_SqFt, {_r2(_m('Carpet_Area_SqFt'))} AS Avg_Carpet_Area,
       {_r2(_m('Investment_Yield_Pct'))} AS Avg_Yield, {_r2(_m('Distance_to_Metro_km'))} AS Avg_Metro_Dist,
       {_r2(_m('Amenity_Score'))} AS Avg_Amenity_Score
FROM s WHERE Cluster_Label IS NOT NULL GROUP BY Cluster_Label"""


def ward_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (tier, ward) over the whole segmented table."""
    return reports.ward_distribution(segmented_listings(spark, data_dir))


WARD_DISTRIBUTION_SQL = f"""WITH {SEGMENTED_CTE}
SELECT Cluster_Label, Ward, count(*)::BIGINT AS Count FROM s
WHERE Cluster_Label IS NOT NULL AND Ward IS NOT NULL GROUP BY ALL"""


def segment_summary(spark: SparkSession, data_dir: str, selection: str = ALL) -> DataFrame:
    """Per tier of the selected rows: count, price in crore, price per sq ft, area, yield, metro km."""
    return reports.segment_summary(segmented_listings(spark, data_dir), selection)


SUMMARY_COLUMNS_SQL = f"""count(Property_ID)::BIGINT AS Count,
       {_r2(_m('Sale_Price_INR') + ' / 1e7')} AS Avg_Price_Cr,
       round_even({_m('Price_per_SqFt')}, 0)::BIGINT AS Avg_PSF,
       round_even({_m('Carpet_Area_SqFt')}, 0)::BIGINT AS Avg_Area,
       {_r2(_m('Investment_Yield_Pct'))} AS Avg_Yield, {_r2(_m('Distance_to_Metro_km'))} AS Avg_Metro_km"""

SEGMENT_SUMMARY_SQL = f"""WITH {SEGMENTED_CTE}
SELECT Cluster_Label, {SUMMARY_COLUMNS_SQL}
FROM s WHERE Cluster_Label IS NOT NULL GROUP BY Cluster_Label"""


def segment_report_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table for All, Value, Premium and Luxury from one aggregation."""
    return reports.summary_for_all_selections(segmented_listings(spark, data_dir), SELECTIONS)


SEGMENT_REPORT_ALL_SELECTIONS_SQL = f"""WITH {SEGMENTED_CTE},
g AS (SELECT Cluster_Label, {SUMMARY_COLUMNS_SQL} FROM s WHERE Cluster_Label IS NOT NULL GROUP BY Cluster_Label),
sel AS (SELECT unnest(['All', 'Value', 'Premium', 'Luxury']) AS selection)
SELECT sel.selection, g.* FROM sel JOIN g ON sel.selection = 'All' OR sel.selection = g.Cluster_Label"""


def ward_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ward, tier): rows, share of the ward, mean price per sq ft and yield."""
    return reports.ward_tier_summary(segmented_listings(spark, data_dir))


WARD_TIER_SUMMARY_SQL = f"""WITH {SEGMENTED_CTE},
g AS (SELECT Ward, Cluster_Label, count(*) AS rows, {_r2(_m('Price_per_SqFt'))} AS Avg_Price_SqFt,
             {_r2(_m('Investment_Yield_Pct'))} AS Avg_Yield
      FROM s WHERE Ward IS NOT NULL AND Cluster_Label IS NOT NULL GROUP BY ALL)
SELECT Ward, Cluster_Label, rows::BIGINT AS rows, rows / sum(rows) OVER (PARTITION BY Ward) AS share,
       Avg_Price_SqFt, Avg_Yield FROM g"""


def tier_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: values counted, minimum, lower median and maximum price per sq ft (exact)."""
    seg = segmented_listings(spark, data_dir)
    vals = seg.where(F.col("Cluster_Label").isNotNull()).select(
        "Cluster_Label", nan_to_null("Price_per_SqFt").alias("psf")
    ).where(F.col("psf").isNotNull())
    picked = order_stats.value_at_rank(vals, "Cluster_Label", "psf", F.ceil(F.col("n") / F.lit(2)))
    return picked.select(
        "Cluster_Label", "n", F.col("lowest").alias("min_psf"), F.col("picked").alias("median_psf"), F.col("highest").alias("max_psf")
    )


TIER_PRICE_RANGES_SQL = f"""WITH {SEGMENTED_CTE},
v AS (SELECT Cluster_Label, Price_per_SqFt AS p FROM s
      WHERE Cluster_Label IS NOT NULL AND Price_per_SqFt IS NOT NULL AND NOT isnan(Price_per_SqFt)),
r AS (SELECT *, row_number() OVER (PARTITION BY Cluster_Label ORDER BY p) AS rk,
             count(*) OVER (PARTITION BY Cluster_Label) AS n FROM v)
SELECT Cluster_Label, any_value(n)::BIGINT AS n, min(p) AS min_psf,
       max(CASE WHEN rk = ceil(n / 2) THEN p END) AS median_psf, max(p) AS max_psf
FROM r GROUP BY Cluster_Label"""


def jittered_segmented(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """S geocoded and jittered; a row's noise depends only on its listing content and the seed."""
    seg = segmented_listings(spark, data_dir)
    placed = geo.geocode(seg, load(spark, data_dir, "wards"))
    return geo.jitter(placed, LISTING_COLUMNS, seed)


def map_points(spark: SparkSession, data_dir: str, selection: str = ALL, seed: int = 42) -> DataFrame:
    """The map's points for a selection: jittered position, tier, price size and hover values."""
    return reports.map_points(jittered_segmented(spark, data_dir, seed), selection)


def yield_price_points(spark: SparkSession, data_dir: str, selection: str = ALL) -> DataFrame:
    """Price per sq ft against yield for every selected row, unchanged."""
    return reports.yield_price_points(segmented_listings(spark, data_dir), selection)


YIELD_PRICE_POINTS_SQL = f"""WITH {SEGMENTED_CTE}
SELECT Price_per_SqFt, Investment_Yield_Pct, Cluster_Label, Ward, Carpet_Area_SqFt FROM s"""


def latest_run_id(run_records: DataFrame) -> int | None:
    """The run with the latest finished_at (ties to the larger run_id)."""
    row = run_records.agg(F.max(F.struct("finished_at", "run_id")).alias("m")).collect()[0]["m"]
    return None if row is None else int(row["run_id"])


def kpi_report(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The five headline figures as text, with a run's scores (default the latest-finished run)."""
    records = load(spark, data_dir, "run_records")
    rid = run_id if run_id is not None else latest_run_id(records)
    parsed = read_run_records(records.where(F.col("run_id") == F.lit(rid)))
    return reports.kpi_report(reports.portfolio_kpis(load(spark, data_dir, "listings")), parsed)


KPI_REPORT_SQL = f"""
WITH {PARSED_RECORDS_CTE},
k AS (SELECT count(*) AS n,
             avg(Sale_Price_INR) FILTER (WHERE NOT isnan(Sale_Price_INR)) / 1e7 AS price,
             avg(Investment_Yield_Pct) FILTER (WHERE NOT isnan(Investment_Yield_Pct)) AS yld FROM listings),
r AS (SELECT * FROM parsed ORDER BY finished_at DESC, run_id DESC LIMIT 1)
SELECT format('{{:,}}', n) AS total_properties,
       '₹' || printf('%.1f', price) || ' Cr' AS avg_price,
       CASE WHEN isinf(yld) AND yld > 0 THEN 'inf' ELSE printf('%.2f', yld) END || '%' AS avg_yield,
       coalesce((SELECT CAST(silhouette_score AS VARCHAR) FROM r), 'N/A') AS silhouette_score,
       coalesce((SELECT CAST(davies_bouldin_index AS VARCHAR) FROM r), 'N/A') AS davies_bouldin_index
FROM k"""


class Report:
    """The report's state: jittered segmented rows (computed once), importances and a run record.

    Every selection reuses the same jittered rows, so a point never moves
    between selections.  The jittered table is materialized in the shared
    folder when the report starts.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_id: int | None = None, seed: int = 42):
        records = load(spark, data_dir, "run_records")
        self.run_id = run_id if run_id is not None else latest_run_id(records)
        self.points = materialize(jittered_segmented(spark, data_dir, seed))
        self.segmented = self.points.select(*SEGMENTED_COLUMNS)
        try:
            matrix = load(spark, data_dir, "importances")
            self.importance_matrix = matrix.where(F.col("run_id") == F.lit(self.run_id))
        except AnalysisException:
            # No importance matrix: the report still starts, with an empty ranking.
            self.importance_matrix = spark.createDataFrame([], "run_id bigint, feature string, Value double, Premium double, Luxury double")
        self.record = read_run_records(records.where(F.col("run_id") == F.lit(self.run_id)))
        self.kpis = reports.kpi_report(reports.portfolio_kpis(self.segmented), self.record)

    def select(self, selection: str = ALL) -> dict[str, DataFrame]:
        """The five outputs of one selection; the ward distribution ignores the selection."""
        importance = rank_importance_op(segment_importance_op(self.importance_matrix, selection))
        return {
            "summary": reports.segment_summary(self.segmented, selection),
            "map_points": reports.map_points(self.points, selection),
            "importance": importance,
            "yield_price_points": reports.yield_price_points(self.segmented, selection),
            "ward_distribution": reports.ward_distribution(self.segmented),
        }


def report_startup(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Start the report and return its headline KPI row (as ``kpi_report`` for the run)."""
    return Report(spark, data_dir, run_id).kpis


def segment_report(spark: SparkSession, data_dir: str, selection: str = ALL, out_dir: str | None = None) -> DataFrame:
    """The summary table for one selection; all five outputs are written, a Parquet folder each.

    Together they become the current version of ``out_dir`` (see ``versions``),
    so readers never find outputs of different selections or deliveries.
    """

    def save(path: str) -> None:
        for name, output in Report(spark, data_dir).select(selection).items():
            output.write.parquet(f"{path}/{name}")

    return spark.read.parquet(f"{versions.publish(spark, out_dir or scratch_path(spark, 'report'), save)}/summary")


def write_segmented(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the segmented listings as header CSV, in place of what ``out_dir`` held, and return them read back."""
    target = out_dir or scratch_path(spark, "segmented-csv")
    segmented_csv.write(segmented_listings(spark, data_dir), target)
    return segmented_csv.read(spark, target)


WRITE_SEGMENTED_SQL = f"WITH {SEGMENTED_CTE} SELECT * FROM s"
