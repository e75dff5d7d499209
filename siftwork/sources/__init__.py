"""Readers for input tables and raw files, and management of job output directories."""
