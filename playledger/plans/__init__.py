"""Batch jobs that load, quality-check, publish and correct the bronze, silver and gold layers."""
