"""Batch and streaming source readers, and utilities for writing tables to source directories."""
