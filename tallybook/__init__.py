"""Tallybook turns manual exports of clients, estimates and invoices into clean tables, lists and reports."""

__version__ = "0.1.0"
