"""Batch, streaming, graph and machine learning jobs for common analytics workloads on Spark."""

__version__ = "0.1.0"
