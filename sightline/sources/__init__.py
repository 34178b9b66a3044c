"""Typed reads of the raw tables, file loaders and table writers."""
