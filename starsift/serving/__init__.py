"""Serving layer for dashboards and analysts: trends, rankings, searches and exports built from gold tables."""
