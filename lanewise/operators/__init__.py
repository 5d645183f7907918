"""Reusable DataFrame transformations used to compose jobs.

`eventlog`, `stock`, `sequencing` and `billing` are specific to the laboratory's tables; the other
modules are schema-agnostic. All are designed to handle heavily skewed keys.
"""
