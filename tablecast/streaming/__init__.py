"""Structured Streaming versions of the reports and scorers.

Inputs arrive as Parquet files in a folder and are read under a declared
schema. Progress and aggregation state live in a checkpoint folder, so a
stopped query resumes where it left off and counts each input row once.
"""
