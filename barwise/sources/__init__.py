"""Readers and writers: bar files, trades, kline pages and the pipeline's own files."""
