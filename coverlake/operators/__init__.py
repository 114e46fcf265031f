"""Generic DataFrame operators with no insurance-specific logic.

Each stays exact and parallel under data skew, where one key holds a large share of the rows.
"""
