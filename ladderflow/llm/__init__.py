"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* rows with a null ``doc_id`` are ignored;
* rows are deduplicated by ``doc_id``, keeping the lexicographically smallest text;
* null text is treated as an empty string, and text is never truncated;
* other columns are ignored, regardless of their names;
* empty input produces an empty result with the usual schema.

Most operators scan their input more than once, so pass a materialized table rather than an expensive
or nondeterministic plan. Nothing else in the library depends on this package.
"""
