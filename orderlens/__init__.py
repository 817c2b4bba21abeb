"""orderlens: order and delivery analytics on Apache Spark.

The library keeps operational order data in a staging layer (snapshots for
customers and products, append-only version logs for orders and order items),
recovers each record's current state from its version history at read time,
builds report aggregates and a partitioned star schema, checks data quality,
merges change batches, and keeps tables fresh with Structured Streaming.

Every transformation is a DataFrame -> DataFrame function; reading and writing
sit at the edges (``orderlens.sources`` and ``orderlens.plans``), and clocks
such as ``now`` or ``as_of`` are always arguments.
"""

__version__ = "0.1.0"
