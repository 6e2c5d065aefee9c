"""Property graphs represented as vertex and edge DataFrames, with join-based graph algorithms."""
