"""Structured Streaming jobs over the payment feed, the monthly payments feed and the order log.

Each job reads its feed with ``readStream`` (a folder, or a glob naming one
file), checkpoints its progress, and keeps a result table current from
``foreachBatch``. Every batch is merged idempotently, so a batch replayed
after a failure, or a restart from the checkpoint, leaves the result as if
each row had been seen once.
"""
