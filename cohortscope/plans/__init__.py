"""Whole jobs built from the operators: mart, SQL views, reports, merges and per-table entry points."""
