"""Column names, measure order, tier names and table schemas shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight clustering measures, in the fixed order used by feature vectors,
# scalers, saved centres and run records.
MEASURES = [
    "Price_per_SqFt",
    "Carpet_Area_SqFt",
    "Investment_Yield_Pct",
    "Distance_to_Metro_km",
    "Amenity_Score",
    "Floor_Ratio",
    "Building_Age_Years",
    "Crime_Rate_Index",
]

# Tier names by ascending mean price per square foot.
TIER_NAMES = ["Value", "Premium", "Luxury", "Ultra Luxury"]

# Tiers that have a column in the importance matrix, and the one used when a
# selection names no such column.
IMPORTANCE_TIERS = ["Value", "Premium", "Luxury"]
IMPORTANCE_FALLBACK = "Luxury"

# Report selections: every tier, or all rows.
ALL = "All"
SELECTIONS = ["All", "Value", "Premium", "Luxury"]

# Map position for a ward the gazetteer cannot place (latitude, longitude).
DEFAULT_POINT = (19.08, 72.88)

# Deviation of the map jitter, in degrees, on each axis.
JITTER_SIGMA = 0.008

# The measure that orders tiers.
PRICE_MEASURE = "Price_per_SqFt"

REQUIRED_LISTING_COLUMNS = ["Property_ID", "Ward", "Sale_Price_INR", *MEASURES]

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("Property_ID", T.LongType()),
        T.StructField("Ward", T.StringType()),
        T.StructField("Sale_Price_INR", T.DoubleType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

SEGMENTED_SCHEMA = T.StructType(
    [
        *LISTINGS_SCHEMA.fields,
        T.StructField("Cluster_ID", T.IntegerType()),
        T.StructField("Cluster_Label", T.StringType()),
    ]
)

SEGMENTED_COLUMNS = [f.name for f in SEGMENTED_SCHEMA.fields]
