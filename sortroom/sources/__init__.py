"""Readers and writers: input tables, mbox files, thread exports, stored tables and models."""
