"""Batch jobs that read, transform and write data. All paths are passed as arguments."""
