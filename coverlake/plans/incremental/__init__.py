"""Incrementally maintained tables, where each load writes only the changes.

Each module has a function or class that applies one load, and a job that splits a full feed into
loads by received_at and applies them in order.
"""
