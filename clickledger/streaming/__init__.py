"""Tables maintained by Structured Streaming rather than the weekly batch run.

Rows can arrive over a year late and must still be counted, so no job sets a watermark. To limit state growth,
additive aggregates are accumulated directly in the target table. Any remaining state is stored in RocksDB.
"""
