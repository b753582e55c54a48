"""Unsupervised models that detect anomalous reviews not covered by the rules."""
