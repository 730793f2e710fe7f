"""Operators that prepare text for training language models, each in a module of its own.

They work on tables of documents (``doc_id``, ``text``, any further columns), web pages
(``page_id``, ``url``, ``html``) and benchmark items (``item_id``, ``text``).
``runlens.llm.jobs`` applies each one to a folder of such tables.
"""
