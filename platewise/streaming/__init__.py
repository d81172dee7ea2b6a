"""Structured Streaming jobs that incrementally update tables as orders and deliveries arrive.

An order can be resent or corrected months later, and late data must never be dropped, so no
watermark could safely evict rows from Spark's state store. These jobs persist their state in
Parquet tables instead. Executors are therefore stateless, and each micro-batch is an ordinary
Spark job that deduplicates rows before the shuffle and splits hot keys.

``platewise.streaming.queries`` replays a folder of Parquet tables through each job.
"""
