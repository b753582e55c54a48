"""Per-review behavioural features used by signal rules and anomaly models."""
