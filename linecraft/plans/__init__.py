"""Jobs over landing tables, one module per area.

``words`` (token counts and rankings), ``scores`` (validation, sorts, bands,
totals), ``joins`` (line joins and key statistics), ``lookup`` (roster names
and record enrichment), ``records`` (per-student and per-subject reports),
``estimates`` (one-pass estimates) and ``ingest`` (delivered folders). Each
job takes ``(spark, tables_dir)``; ``sql/`` holds a DuckDB statement per job
that states what it returns.
"""
