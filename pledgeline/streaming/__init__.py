"""Structured Streaming jobs that update tables incrementally.

Calls and recordings can arrive days late, and late data must not be dropped. These jobs therefore
use no watermark: a late row corrects the stored result. Without a watermark Spark's state store
would grow without bound, so state is kept in tables instead. This also keeps adaptive query
execution enabled, which Spark disables for stateful operators.

Each job is a class that accepts any streaming DataFrame with its source's schema. A companion
function backfills the job's tables by replaying a stored table through it.
"""
