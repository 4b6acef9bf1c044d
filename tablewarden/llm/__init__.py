"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Extraction and filtering: ``templates`` (main content of web pages), ``language`` and ``quality``.
Deduplication: ``simhash`` (near-duplicates), ``repeats`` (duplicate passages), ``embeddings`` and ``sketches``.
Training sets: ``mixing``, ``packing`` and ``sharding``. ``queries`` applies them to a data directory.
"""
