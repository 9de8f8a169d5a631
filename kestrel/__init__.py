"""kestrel: Spark-native analytics for retail, ratings, market series, news text,
house prices, water points and credit risk.

Every operator is a function from DataFrames to DataFrames (or a ``pyspark.ml``
stage) so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
