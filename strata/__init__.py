"""strata: a layered (bronze / silver / gold) lake for paged JSON directory feeds, built on Spark.

Paged API responses are validated and landed raw (bronze), read with a fixed record schema and
cleaned by ordered, Unicode-aware rules into Parquet partitioned by country and state (silver),
and summarised into grouped-count marts (gold). Every step is a DataFrame operator that can run
alone or as part of one refresh job.
"""

__version__ = "0.1.0"
