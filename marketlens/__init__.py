"""marketlens: product-listing analytics on Spark.

Raw delimited goods, category, catalog and person files are parsed into
typed DataFrames; revenue, province, price-band, hot-word and category
dimension jobs are compositions of DataFrame operators; results go to
document, key-value and relational outputs through batch writers, and the
counters kept between runs are merged incrementally and idempotently.
"""

__version__ = "0.1.0"
