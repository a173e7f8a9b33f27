"""Readers for input tables and raw deliveries, and writers for job outputs."""
