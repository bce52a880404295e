"""tablecast: take tables from raw files to predictions on Spark.

The package profiles columns and target rates, derives and encodes features,
trains and cross-validates `pyspark.ml` models and exports batch predictions.
Every function takes DataFrames (or a session plus paths) and returns lazy
DataFrames, so Catalyst plans, prunes and distributes all row work.

Sub-packages:

* ``sources``    - table loading, CSV reading/writing, timestamped exports
* ``functions``  - column expressions and their SQL-callable twins
* ``operators``  - profiling, binning, row numbering, splitting, features, models
* ``plans``      - the named jobs and reports, each a function of (spark, base)
* ``streaming``  - the same aggregates and scorers over arriving files
"""

__version__ = "0.1.0"
