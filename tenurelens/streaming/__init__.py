"""Incremental versions of the per-employee and funnel summaries.

Each job reads a raw export as a file stream, keeps its aggregate in Spark's
state store (checkpointed, so a restarted job resumes without losing or
double-counting lines) and upserts the changed keys into a result table.
"""
