"""Sinks: keyed snapshot tables, text folders and run folders."""
