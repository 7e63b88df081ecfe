"""Property-portfolio segmentation and reporting on Apache Spark.

The package standardizes numeric property measures, fits k-means with
restarts, scores clusterings (inertia, Euclidean silhouette, Davies-Bouldin),
names clusters as ordered price tiers and builds the tables a portfolio
report needs: headline figures, tier profiles, ward distributions, map
points and importance rankings.  Every operator takes and returns Spark
DataFrames; only model-sized values (statistics, centres) reach the driver.

Layout:

* ``functions``  column expressions (rounding, validity checks, formatting,
  distances, repeatable noise)
* ``sources``    readers and writers (listings, run records, importances,
  segmented CSV)
* ``operators``  DataFrame operators (scaling, k-means, quality scores, tiers,
  reports, de-duplication, models)
* ``plans``      end-to-end jobs over a folder of tables, one per query name
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
