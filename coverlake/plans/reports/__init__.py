"""Customer, coverage and claims reports, built on the latest silver records."""
