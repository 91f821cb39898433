"""Batch jobs that read and write stored tables. Each can be safely restarted after an interruption."""
