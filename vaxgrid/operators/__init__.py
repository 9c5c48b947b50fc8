"""Reusable DataFrame operators: dimensions, keyed reductions, ranks, graph walks."""
