"""barkit: daily market price analytics on Spark.

The library reads vendor bar feeds and CSV drop files, keeps a current bars
table (one row per ticker and trading day), adds trailing indicators (simple
moving average and relative strength index), fits next-day close models with
MLlib, builds report tables, and profiles storage formats.  Every step is a
DataFrame transformation that Spark plans, partitions and shuffles.
"""

__all__ = ["schemas", "workspace"]
