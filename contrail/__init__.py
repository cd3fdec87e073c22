"""contrail: airline on-time performance analytics on Spark.

The package turns flight and airport records into typed DataFrames and
offers composable operators (filters, aggregates, rankings, joins,
history maintenance, graph measures, models and streaming jobs) built
from Spark's DataFrame, SQL, MLlib and Structured Streaming APIs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
