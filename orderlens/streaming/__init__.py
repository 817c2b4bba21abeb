"""Structured Streaming jobs that keep staging and report tables fresh.

Every job reads files with an explicit schema, keeps a checkpoint (so a
stopped job resumes where it left off without losing or repeating input) and
takes its trigger as an argument: the services run on a processing-time
trigger, tests and catch-up runs use ``availableNow``.

Tables maintained from ``foreachBatch`` are written as one version per
micro-batch, numbered by the batch id: a retried batch rewrites the same
version from the same predecessor, so retries never double count.
"""
