"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row gets a result, so duplicate rows get identical results and empty input gives empty output;
* other columns pass through unchanged, except that a result column replaces an input column of the same name;
* results do not depend on row order or partitioning.

Intermediate tables are written to ``spark.checkpoint.dir`` so they survive executor loss.
"""
