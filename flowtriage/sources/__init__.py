"""Readers and writers: capture CSV lines, detection requests, splits, the
audit table and model bundles."""
