"""Starsift: review-integrity analytics on Spark, from landed JSON files to an investigation queue."""

__version__ = "0.1.0"
