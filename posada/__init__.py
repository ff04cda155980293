"""posada: Spark-native analytics for hotel and restaurant operations.

The package turns raw hotel data (reservation text blocks, room and menu files,
staff tables, customer and menu message topics) into typed tables, marts and
answers to business questions, using only the DataFrame, SQL and Structured
Streaming APIs. Every public function either takes DataFrames and returns a
DataFrame, or takes a SparkSession plus folder paths; the caller owns the
session and every path.
"""

__version__ = "0.1.0"
