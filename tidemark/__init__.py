"""tidemark: incremental ELT of landed JSON API responses into keyed tables and daily marts, on Spark.

Landed responses are parsed and checked once, flattened into typed rows, reduced to
the latest row per key and merged into keyed staging tables; daily marts are
refreshed for just the days a load touched. Batch back-fills and Structured
Streaming share the same DataFrame operators.
"""

__version__ = "0.1.0"
