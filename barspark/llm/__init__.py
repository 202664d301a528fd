"""Operators that prepare text corpora for training language models. Nothing else in barspark depends on them.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

* null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
* texts are processed whole, so task memory scales with the longest text;
* ids are only passed through, so they may be null or duplicated, and every row gets its own result;
* empty input produces an empty result with the usual schema;
* other columns are ignored, and an output column replaces any passthrough column with the same name.
"""
