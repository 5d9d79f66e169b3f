"""Batch jobs on the change feeds: warehouse merges, history tables and feed health reports."""
