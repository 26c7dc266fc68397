"""Tables updated incrementally from streams.

Late rows are always included, however late, so no watermark could ever evict streaming state. Most
tables therefore act as their own state; only the profiles also use Spark's state store. Each
micro-batch is merged in a single atomic commit that records its batch ID, so a batch replayed
after a restart is detected and skipped.

Each function processes all available input and returns the stored table. With an ``interval`` such
as ``"5 minutes"`` it keeps polling instead.
"""
