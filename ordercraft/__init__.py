"""ordercraft: Spark-native cleaning, warehousing and analysis of retail order lines.

The package turns raw order-line exports (all-text columns, dirty values) into a
typed 27-column fact table with customer and product dimensions, and answers
business questions over it.  Every public function takes and returns Spark
DataFrames; only the jobs in :mod:`ordercraft.plans.jobs` trigger actions.

Layout:

* :mod:`ordercraft.functions` - column expressions (parsing, text, money).
* :mod:`ordercraft.sources` - readers and writers (Parquet tables, CSV text, warehouse).
* :mod:`ordercraft.operators` - reusable DataFrame operators (cleaning, ranking,
  exact quantiles, profiling, distributions, sampling).
* :mod:`ordercraft.plans` - the cleaned fact, summary views, business questions,
  warehouse jobs and incremental refresh.
* :mod:`ordercraft.streaming` - streaming maintenance of monthly sales.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
