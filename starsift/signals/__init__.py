"""Versioned signal rules. A signal flags a review for investigation; it is never proof of fraud."""
