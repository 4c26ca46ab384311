"""Showing rows to a person: a labelled preview of a batch, or a console stream."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, label: str = "", rows: int = 20):
    """Print up to ``rows`` rows under ``label``; a stream goes to the console sink."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", "false").queryName(label or None).start()
    if label:
        print(label)
    df.show(rows, truncate=False)
    return None
