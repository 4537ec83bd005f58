"""Structured Streaming jobs. Each processes all available input files and returns its output table.

Rerunning a job with the same ``output`` directory resumes where the previous run stopped.
"""
