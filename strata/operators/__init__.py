"""Reusable, column-agnostic DataFrame operators.

Operators take column names as arguments and know nothing about CRM or ERP;
the table builds in ``strata.plans`` wire them to the warehouse's columns.
"""
