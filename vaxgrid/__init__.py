"""vaxgrid: child-immunisation registry analytics on Spark.

Flattens JSON client and event documents, builds visit, registration, stock,
encounter and activity reports from documents and relational clinical records,
resolves location hierarchies and providers, repairs duplicate or invalid
records, pseudonymises clients and reshapes messages in batch or as streams.
Every job is a DataFrame plan; I/O happens only at the edges.
"""

__all__ = ["codes", "session"]
