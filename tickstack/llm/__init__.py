"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever else it holds)
and returns a DataFrame.  Text is read whole; rows are only moved between tasks as short keys.

* ``repeats``        passages that earlier documents already hold
* ``packing``        documents packed into training sequences of a fixed length
* ``mixing``         sources mixed to target weights
* ``line_quality``   line-by-line cleaning and the verdict on what is left
* ``hamming_search`` exact nearest binary codes
* ``token_counts``   tokens per document under a word-piece vocabulary
* ``language``       language identification by cross-parsing
* ``simhash``        near-duplicate groups by fingerprint distance
* ``personal_data``  personal data, by patterns and a segment model
* ``secret_scan``    credentials, by one automaton over all rules
* ``alignment``      how the tokens of two vocabularies correspond
* ``conversations``  conversations repaired at the least cost
* ``sharding``       a corpus in random order, in shards of equal size

``jobs`` applies each of them to the tables of a folder.
"""
