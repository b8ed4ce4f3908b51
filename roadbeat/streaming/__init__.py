"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive hours late or with clock skew and must still be processed. A watermark would drop
them, and without one the executors' state store would grow unbounded. Each job therefore keeps its
state in tables next to its checkpoint, and a micro-batch reads only the state it affects.
"""
