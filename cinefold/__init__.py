"""Clean, reconcile, load and analyse a film catalog on Apache Spark."""

__version__ = "0.1.0"
