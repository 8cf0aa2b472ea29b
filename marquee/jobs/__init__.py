"""Batch jobs that write reports and maintain stored tables."""
