"""Structured Streaming versions of the cleaning, the reports and the scoring.

Sources are Parquet folders read as streams (files in arrival order); progress
lives in a checkpoint folder, so a stopped job resumes where it was without
losing or repeating rows.
"""
