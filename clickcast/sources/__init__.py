"""Readers and writers of click tables, raw click text and feature files."""
