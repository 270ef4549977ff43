"""stellate: a PySpark engine that turns overlapping operational tables into a typed star schema.

The library is a set of DataFrame-in, DataFrame-out operators (``stellate.operators``),
readers and writers (``stellate.sources``), column functions (``stellate.functions``),
the wholesaler's star model and reports built from them (``stellate.plans``) and
Structured Streaming jobs (``stellate.streaming``).
"""

__version__ = "0.1.0"
