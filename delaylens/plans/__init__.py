"""The published delay tables, the reports built on them, and runnable jobs."""
