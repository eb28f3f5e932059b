"""Operators for preparing text corpora for language-model training.

Each module holds one operator on tables of documents or embeddings:

* ``exact_dedup``     -- equal texts, screened by static filters per snapshot.
* ``minhash_dedup``   -- near-duplicate texts by SuperMinHash signatures.
* ``embedding_dedup`` -- near-duplicate vectors by Euclidean hashing.
* ``line_dedup``      -- repeated runs of lines, named by prefix doubling.
* ``toxicity``, ``language_id``, ``licenses`` -- classifiers trained here.
* ``bpe``             -- encoding and decoding with a given vocabulary file.
* ``archives``        -- legacy web archives to WARC, and WARC read back.
* ``vector_codes``    -- short codes of vectors from trained codebooks.
* ``resampling``      -- documents drawn by their likeness to a target text.
* ``sharding``, ``mixing`` -- even shards and target mixtures, in SQL functions.

Shared by them: ``texts`` (word and shingle hashes in numpy), ``components``
(distributed union-find) and ``storage`` (intermediate tables).
"""
