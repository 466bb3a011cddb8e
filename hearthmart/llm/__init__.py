"""Operators that prepare training data for language models. Nothing else in the library depends on them.

``html_text``        visible text extraction from web pages, with browser-like layout
``language_id``      language identification using prediction by partial matching (PPM)
``quality``          repetition rules and Kneser-Ney perplexity buckets
``lm_scoring``       log probabilities under a gated recurrent model
``jaccard_join``     near-duplicate text detection using a prefix-tree join on shingle sets
``embedding_dedup``  near-duplicate vector detection using a forest of spill trees
``pii``              PII span scoring and redaction
``mixing``           upsampling and downsampling of sources to target weights
``chat``             conversations formatted as training texts with a loss mask
``packing``          token ids packed into fixed-length sequences

``queries`` applies them to stored tables. Intermediate tables are written under ``spark.checkpoint.dir``.
"""
