"""Structured Streaming jobs that update tables as sales files arrive.

Sales can arrive months late and must still be counted, so no watermarks are used. Each stream
stores its checkpoint alongside its tables and resumes from it when restarted on the same folder.
"""
