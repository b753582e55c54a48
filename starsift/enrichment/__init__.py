"""Sentiment and topic labelling of review text, and detection of rating/sentiment mismatches."""
