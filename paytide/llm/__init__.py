"""Text preprocessing for language model training. Nothing else in Paytide depends on this package.

A *documents* DataFrame has an integer ``doc_id`` and a ``text``, and may have any other columns.
Every operator follows these rules:

- Null text is treated as empty. Invalid UTF-8 is read as the Unicode replacement character.
- Empty input produces an empty result.
- Extra columns are ignored or passed through. An output column overwrites one of the same name.
- Ids may be duplicated or null. Rows with the same id but different text are distinct
  documents, and null ids sort last wherever order matters.
- Texts are processed whole. Task memory is bounded by a constant and by the longest text.
"""
