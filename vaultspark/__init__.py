"""A PySpark toolkit for building and querying a Data Vault warehouse of a social network."""

__version__ = "0.1.0"
