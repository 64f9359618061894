"""Taxi trip ingestion, reporting and analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations and
``sources`` the readers and writers. The jobs built from them are in ``plans`` (batch) and ``streaming``.
"""

__version__ = "0.1.0"
