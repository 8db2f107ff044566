"""Landed API records: declared-schema readers, normalisers, checks and CSV export."""
