"""User accounts and their login credentials, kept consistent at scale with Apache Spark."""

__version__ = "0.1.0"
