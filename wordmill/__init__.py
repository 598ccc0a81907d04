"""wordmill: batch and streaming text analytics on Apache Spark.

The library counts words over a corpus, merges translation dictionaries by
headword, and builds a positional inverted index that later runs update by
key. Every step is a ``DataFrame -> DataFrame`` function built from Spark's
own operators, so it composes with ``df.transform`` and runs unchanged from a
laptop to a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
