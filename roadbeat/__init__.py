"""Batch and streaming analytics for crowd-sourced road alerts, on Apache Spark."""

__version__ = "0.1.0"
