"""Readers for the package's inputs: staged tables, landed archives, logs."""
