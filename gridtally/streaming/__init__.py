"""Structured Streaming jobs over the telemetry and outage report feeds.

Rows can arrive months late and none may be dropped, so no job sets a watermark. State is kept on
disk: in the RocksDB state store for key lookups, and in time-partitioned tables for range scans
over history. In both cases, the cost of a micro-batch does not grow with the size of the history.
"""
