"""binforge: Spark analytics for a package registry and the farm that builds its binaries.

From registry dumps, version indexes, install telemetry, release listings and CI logs the
library works out which packages are popular or in demand, which version each request
resolves to, which binaries are missing on which target, which builds deserve a limited
budget, and which errors break builds most often.

Operators are plain functions from DataFrames to DataFrames (``binforge.operators``);
readers and writers live in ``binforge.sources``; column expressions in
``binforge.functions``; named end-to-end jobs that read a table folder in
``binforge.plans``; and continuous jobs in ``binforge.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
