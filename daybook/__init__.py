"""Spark jobs that sync contact-centre tables from daily JSON reports and report on the data."""

__version__ = "0.1.0"
