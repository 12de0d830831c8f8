"""basketlake: a Spark-native lake and analytics library for grocery basket data.

Raw order extracts, catalog snapshots, catalog API responses and a click stream are
landed in a bronze layer, cleaned into silver tables with quarantined rejects, and
turned into gold features, reorder models and product recommendations. Every job is
a function from DataFrames to DataFrames; Spark plans and runs the work.
"""

__version__ = "0.1.0"
