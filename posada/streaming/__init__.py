"""Message topics: decoding, streaming landing to Parquet, stateful merges
(latest profile, running counts, de-duplication) and publishing."""
