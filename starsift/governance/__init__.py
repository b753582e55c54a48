"""Governance metadata: control tables, the data dictionary, comments and tags."""
