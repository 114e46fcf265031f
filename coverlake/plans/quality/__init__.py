"""Data quality alerts and reports for the source feeds and the pipeline's effect on them."""
