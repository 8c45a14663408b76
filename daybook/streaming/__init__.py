"""Structured Streaming jobs that update tables as new files arrive.

Replies arrive late and out of order, and none may be dropped, so these jobs don't use watermarks.
Small state is kept in Spark's state store; state that grows with sessions or events is in tables.
"""
