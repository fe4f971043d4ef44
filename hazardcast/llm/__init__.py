"""Preparing text for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``) or pages, and ``jobs`` applies them to a folder of tables:

* ``decontaminate``  find passages of test sets with a positional inverted index
* ``packing``        pack token pieces into sequences of a fixed length
* ``quality``        rule features and a likelihood-ratio quality filter
* ``repeats``        remove long byte strings that occur more than once
* ``sharding``       uniformly shuffled shards of exactly equal size
* ``urls``           block and allow rules that follow redirects and aliases
* ``near_copies``    groups of documents with nearly the same word n-grams
* ``licenses``       licence notices by similarity with templates
* ``scoring``        a hidden Markov language model
* ``languages``      language identification from text and its surroundings
* ``whitening``      embeddings along their principal components, found exactly
* ``manifest``       a Merkle tree over a table, with a proof for each row
* ``replies``        reply trees formatted as conversations
"""
