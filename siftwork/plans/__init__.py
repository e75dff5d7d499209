"""Batch jobs, one package per subject area. Each package lists its jobs in `__all__`."""
