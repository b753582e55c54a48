"""Aggregation of signal rule results into one explainable risk assessment per review and run."""
