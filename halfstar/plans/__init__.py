"""Batch jobs. Each commits its tables to an output folder and returns its ``TableStore``."""
