"""Batch jobs: each reads a workspace, composes operators and commits the result.

Every job takes a `Run`. Rerunning an interrupted job with the same run id resumes it.
"""
