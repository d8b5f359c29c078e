"""Structured Streaming jobs that update results incrementally.

Corrections can arrive years late and must still be applied, so no job sets a watermark. State is stored off-heap in
RocksDB, and every sink is idempotent, so restarts cause no data loss or duplicates.
"""
