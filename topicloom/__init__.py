"""Extract topic features from keyword lists in large logs with Apache Spark."""

__version__ = "0.1.0"
