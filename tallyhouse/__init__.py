"""Spark jobs for exact integer statistics, a casino game feed and a CRM warehouse."""

__version__ = "0.1.0"
