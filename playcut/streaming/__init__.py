"""Structured Streaming jobs that incrementally maintain exact results as log lines arrive.

Lines can arrive days late or carry timestamps months in the future, so a watermark would drop valid data.
These jobs therefore use no watermarks. Small per-key aggregates are kept in Spark's state store. State that
grows with the log is kept in versioned Parquet tables, where each batch updates only the rows it can affect.
"""
