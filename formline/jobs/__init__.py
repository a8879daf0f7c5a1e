"""Batch jobs. Each writes its own tables to an output directory and is safe to rerun."""
