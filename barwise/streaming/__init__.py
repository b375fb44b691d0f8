"""Structured Streaming jobs: trades to bars, kline ingest and incremental features."""
