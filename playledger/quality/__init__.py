"""Data-quality reports: what was rejected, discarded, late, missing or changed, and why."""
