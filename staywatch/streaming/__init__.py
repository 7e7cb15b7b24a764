"""Structured Streaming jobs that update tables as sales lines and scoring requests arrive.

No stream uses a watermark, because a line may be booked months late and must still be counted. Each
stream stores its checkpoint next to its table, so restarting it on the same directory resumes it.
"""
