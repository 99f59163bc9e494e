"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is always accepted: a review can arrive years after it was written, and polls can arrive out of
order. A watermark would drop such rows, so none is used. Instead, each job defines its result as an
aggregation, such as the latest row or the sum per key, that is independent of input order and
batching. Each micro-batch is merged into the affected buckets on write, so the stored
tables always hold fully merged rows.
"""
