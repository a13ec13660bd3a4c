"""Readers, writers and the tables that jobs persist on shared storage."""
