"""Operators that prepare a text corpus for training a language model. Nothing else in caremill depends on them.

=================  ====================================================================================
``html_text``      main-content extraction from web pages
``quality``        co-trained text quality classifier
``toxicity``       toxic span detection and document-level toxicity scoring
``jaccard_join``   Jaccard similarity join on word n-grams
``vector_dedup``   clustering of near-duplicate embeddings
``curve_index``    nearest-neighbour search over embeddings
``mixing``         downsampling and upsampling of sources to target weights
``bpe``            byte-level BPE encoding and decoding
``token_files``    Parquet storage for token ids with selective reads
``warc_fixity``    corrupt record detection in web archive replicas
=================  ====================================================================================
"""
