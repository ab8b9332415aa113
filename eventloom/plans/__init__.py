"""Whole jobs: the daily and historic runs, warehouse loads and the reports over the tables."""
