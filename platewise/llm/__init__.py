"""Operators that turn raw text into training data for language models.

They take a table of documents with an integer ``doc_id`` and a string ``text``, and follow these
conventions. See each operator's docstring for further details.

- Null text is treated as empty. Texts are always processed whole, so task memory is proportional
  to the longest text. Invalid UTF-8 bytes are treated as replacement characters.
- Ids may be null or duplicated. Rows with the same id and text get the same result. Where order
  matters, documents are sorted by id, nulls last, and then by a hash of the text.
- Extra columns never affect an operator, regardless of their names. Operators that add columns
  overwrite those of the same name, and operators that filter or rewrite rows preserve the schema.
- Empty input produces an empty result with the usual schema.

Operators that compare documents run eagerly and scan their input more than once, so pass a
materialized table. They write intermediate tables under ``spark.checkpoint.dir``.
"""
