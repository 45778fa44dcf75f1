"""Text corpus preprocessing for language model training.

Each module implements one operator as a set of DataFrame transformations:

=====================  ==============================================================
``html_extraction``    main content extraction using each host's top-ranked paths
``bpe``                byte-level BPE encoding and decoding
``toxicity``           sparse logistic model over hashed n-grams and skip-grams
``decontamination``    benchmark phrase matching with a positional inverted index
``secret_scan``        key and password detection with rules and character Markov models
``near_duplicates``    near-duplicate clustering using MinHash with tensored banding
``repeated_passages``  repeated long passage detection with Aho-Corasick automata
``personal_data``      PII detection with rules and bootstrapped contexts
``quality``            repetition statistics and per-host boilerplate line detection
``katz``               n-gram language model with Katz backoff
``conversation_trie``  shared conversation prefixes via time-forward processing
``repeated_bytes``     repeated byte string detection with merged Burrows-Wheeler transforms
``token_alignment``    alignment groups and links between the tokens of two tokenizers
=====================  ==============================================================

Unless documented otherwise, every operator handles edge cases as follows:

- Null text is treated as an empty string. Texts are never truncated.
- Only the documented input columns are read, so extra columns cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
- Operators that process each text independently return one row per input row, regardless of id.
  Those that compare documents or collect spans first apply
  :func:`caregrid.llm.corpus.deduplicate_documents`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
