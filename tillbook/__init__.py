"""Sales analytics, live monitoring and demand modelling for invoice lines, on Apache Spark."""

__version__ = "0.1.0"
