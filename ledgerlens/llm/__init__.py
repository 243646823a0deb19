"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, encoding and sharding.

Every operator takes a ``documents`` DataFrame with ``doc_id`` and ``text``; :mod:`ledgerlens.llm.jobs`
has the ready-made jobs over a folder of tables.
"""
