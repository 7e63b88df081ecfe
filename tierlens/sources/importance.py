"""The feature-by-tier importance matrix, read into long form."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierlens.schema import IMPORTANCE_TIERS


def importance_long(importances: DataFrame) -> DataFrame:
    """One row per matrix row and tier: run_id, feature, segment, importance.

    Repeated feature rows stay separate; a null importance stays null.
    """
    return importances.select("run_id", "feature", *IMPORTANCE_TIERS).unpivot(
        ["run_id", "feature"], IMPORTANCE_TIERS, "segment", "importance"
    )
