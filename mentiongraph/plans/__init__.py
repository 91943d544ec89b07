"""Whole jobs over an input folder and the reports on their tables."""
