"""Relational building blocks, each a ``DataFrame -> DataFrame`` function.

* ``relational`` - filters with WHERE / DELETE NULL semantics, copy expansion,
  size-checked broadcasts, spreading under-partitioned input.
* ``history`` - total counts, earliest releases, first and donor rows, backfill,
  first appearance, audits over release history.
* ``lookup`` - one-row-per-key dimensions, lookups that never multiply rows,
  unmatched keys, conflicts.
* ``margins`` - subtotals appended as sentinel-coded rows, and their check.
* ``releases`` - release links, manifest, pending files, landed-file audit.
* ``sorting`` - global order with consecutive positions.
* ``graph`` - connected components (large-star / small-star).
* ``name_match`` - name-based location suggestions.
"""
