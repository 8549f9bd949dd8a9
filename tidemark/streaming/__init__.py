"""Structured Streaming jobs that update results incrementally as files arrive.

``revisable`` contains the streams whose results can be updated by late-arriving data, and ``published`` those that
never revise a value. Both apply the batch operators to each micro-batch. ``jobs`` connects them to the stored input
tables.
"""
