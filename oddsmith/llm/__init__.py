"""Prepare text corpora for training language models.

* Document filtering: ``language``, ``quality_rules``, ``quality_classifier``, ``toxicity``.
* Deduplication: ``line_dedup``, ``near_dedup``.
* Tokenization: ``sentence_pieces``, ``packing``.
* Archives and search: ``warc``, ``neighbours``.
* ``queries`` applies each of them, with production settings, to the tables in a data directory.

Nothing else in the library depends on this package.
"""
