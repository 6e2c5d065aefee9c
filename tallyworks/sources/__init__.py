"""Readers and writers for input tables, text and CSV files, document collections, and catalog and keyed tables."""
