"""strata: layered batch and streaming analytics for order data on Spark.

Raw order records are kept as a Bronze layer, cleaned, de-duplicated and
priced into Silver, checked against declarative quality rules in one pass,
and summarised into a Gold revenue layer partitioned by country.  Every
operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions; jobs and pipelines compose them over layer paths.
"""

__version__ = "0.1.0"
