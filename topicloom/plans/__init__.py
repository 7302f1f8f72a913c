"""Restartable end-to-end batch jobs that validate paths, run operators and write results."""
