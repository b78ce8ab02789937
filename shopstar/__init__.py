"""shopstar: a Spark-native retail warehouse.

It turns the raw feeds of an online store (product catalogue, user accounts,
shopping carts and the log of REST fetches) into a star schema with stable
surrogate keys and exact decimal money, checks its quality, loads it with
upserts and appends, and answers revenue, product, customer and discount
questions as ordinary Spark DataFrames.

Modules:

* ``functions``  column expressions (text cleaning, exact money, md5 tiers)
* ``sources``    readers of the raw feeds and of REST response logs
* ``operators``  dimension and fact builders, keys, quality, history, sketches
* ``plans``      reports and analytics over the warehouse, and the batch loads
* ``storage``    Parquet warehouse tables: staging, upserts, appends, layout
* ``streaming``  Structured Streaming versions of the loads and monitors
"""

__version__ = "0.1.0"
