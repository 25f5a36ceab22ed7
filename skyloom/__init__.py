"""skyloom: a Spark-native sky-catalog preparation engine.

Selects fully covered sky cells, calibrates fluxes, chooses brightness cuts, extracts
object and measurement tables, replicates a sample over the sphere with consistent
keys, and stores the result in spatial chunks that support id lookups and neighbour
joins.  Every step is a DataFrame job; only layout-sized metadata reaches the driver.
"""

from skyloom.layout import Layout, DEFAULT_LAYOUT

__all__ = ["Layout", "DEFAULT_LAYOUT"]
