"""DataFrame transformations.

These share a few schema conventions. *Points* have ``id``, ``features`` and an optional ``label``.
*Members* are points with a ``cluster_no``. *Counts* have ``word`` and ``n``. Other columns pass
through.
"""
