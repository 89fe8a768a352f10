"""Preparation of text corpora for model training: deduplication, cleaning, mixing, packing, archives.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and what
else it needs) and returns a DataFrame; none collects documents to the driver.
"""
