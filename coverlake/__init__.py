"""Bronze, silver and gold data jobs for an insurer's feeds, built on Spark DataFrames."""

__version__ = "0.1.0"
