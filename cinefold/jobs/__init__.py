"""Batch jobs that read sources, apply the transformation plans and write tables to a target."""
