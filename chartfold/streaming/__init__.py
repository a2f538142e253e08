"""Live tables maintained by Structured Streaming.

Late data is never dropped, because an objection or a record number retirement dated years ago still
applies. Queries therefore use no watermarks and retain per-key state indefinitely, on disk in
RocksDB or in stored tables.
"""
