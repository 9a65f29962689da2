"""strata: text, search, graph and sensor-quality analytics as Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame; nothing is collected to
the driver except scalars that steer an iterative loop (an iteration count or a
convergence flag).  Jobs in :mod:`strata.plans` bind the operators to named
Parquet tables under a folder given by the caller.
"""

__all__ = ["session"]
