"""Triggered streaming jobs that process the available files, stop, and resume from a checkpoint.

Records may arrive arbitrarily late, so state can never be evicted and no watermark could bound a
state store. Jobs therefore keep their state in Parquet tables. These are far cheaper per row than a
state store, and Spark can split a skewed key in a table join but not in a state store. The
trade-off is that each batch scans the history, so a few large batches work better than many small
ones.
"""
