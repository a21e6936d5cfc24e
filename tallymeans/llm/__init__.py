"""Text and embedding preprocessing for language model training.

The rest of the library does not depend on this subpackage. Its ``README.md`` lists the operators.
"""
