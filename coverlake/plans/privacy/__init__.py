"""Mask identity numbers for display and export, and measure re-identification risk."""
