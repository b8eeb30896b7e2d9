"""Trip, weather and road-advisory analytics as PySpark jobs."""

__version__ = "0.1.0"
