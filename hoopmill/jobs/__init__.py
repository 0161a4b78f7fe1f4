"""Batch jobs that process DataFrames and write their outputs to a workspace."""
