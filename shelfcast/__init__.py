"""Retail analytics on Spark for shops with seasonal, calendar-driven demand."""

__version__ = "0.1.0"
