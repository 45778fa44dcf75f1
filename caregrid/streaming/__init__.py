"""Streaming jobs that incrementally update stored tables.

Data may arrive out of order and arbitrarily late, so these jobs set no watermark. Their
state has one small entry per key; sessions from ``caregrid.session`` store it in RocksDB.
"""
