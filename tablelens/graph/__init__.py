"""Iterative algorithms over edge tables with the bigint columns ``node`` and ``parent``.

Each iteration runs a few joins and aggregations and stages the result in shared storage. None of
the algorithms limits graph depth or node degree.
"""
