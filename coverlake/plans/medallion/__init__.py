"""Medallion pipeline from raw feeds through bronze and silver to the two gold tables."""
