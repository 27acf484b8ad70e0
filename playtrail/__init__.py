"""playtrail: a Spark-native engine for media-usage event data.

Raw CSV feeds land as Bronze Parquet with lineage, are cleaned into a
date-partitioned Silver table and summarised into four Gold metric tables,
refreshed in full or incrementally (batch or Structured Streaming) and
published to a SQL warehouse.  Every step is a DataFrame transformation or a
Spark job; nothing is collected to the driver except bounded metadata such as
the list of touched dates or a one-row count.
"""

__version__ = "0.1.0"
