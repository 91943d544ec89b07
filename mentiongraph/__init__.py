"""Build and analyse the graph of how online communities mention one another.

Sub-packages:

* ``sources``   – raw inputs and stored tables: seed list, snapshots, dump
  lines, strict record decoding, zstd landing.
* ``functions`` – column expressions: the two mention grammars, name
  qualification, status predicates.
* ``operators`` – DataFrame operators: wiki references, discovery steps,
  post mentions, dictionaries, reports, graph algorithms, audits.
* ``plans``     – whole jobs over an input folder (discovery, post ingest)
  and the reports that read their tables.
* ``streaming`` – incremental ingest and continuously maintained tables over
  a stream of dump files.
"""

__version__ = "0.1.0"
