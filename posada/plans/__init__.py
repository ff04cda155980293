"""Query plans over the raw tables. Query functions take a SparkSession and the
folder holding the raw tables and return a lazy DataFrame; ``jobs`` also holds
whole jobs that write to the lake or a database, with every path passed in."""
