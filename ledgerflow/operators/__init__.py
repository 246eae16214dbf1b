"""Reusable DataFrame operators.

Each operator is a composition of built-in DataFrame operations, planned by Catalyst:
no Python UDFs, no driver-side loops. Operators that would otherwise put a whole hot
key into one task (running totals, moving windows, top-n) split the work by a bucket
and stitch the buckets back together with small prefix tables.
"""
