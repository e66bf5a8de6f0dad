"""Readers and writers: raw feeds, download list, workbooks, lake and tables."""
