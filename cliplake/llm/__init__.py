"""Operators that turn a raw corpus into training data for language models.

Documents are rows with a long ``doc_id`` and a ``text``, plus ``lang`` or ``source`` where needed. Vectors are rows
with a long ``vec_id`` and an ``embedding``. Extra columns never affect an operator, regardless of their names: they
are either ignored or passed through, and are overwritten only if they share a name with an output column. Empty
input produces empty output. Texts are never truncated.

Reused results are checkpointed to the session's ``spark.checkpoint.dir``, and all randomness comes from seeded
hashes, so tasks retried after an executor failure produce the same output.
"""
