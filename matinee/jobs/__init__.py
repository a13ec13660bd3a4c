"""Batch jobs that read from input paths, write durable output and are safe to rerun."""
