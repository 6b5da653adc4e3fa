"""spindle: batch and streaming analytics over film credits, film weights, text and weather
records, and binary key/value records, written as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions shared by the jobs (line splitting, number parsing,
  tokenizers, fixed-width fields, Bloom filter positions, size checks)
* ``sources``    readers and writers: text folders, tab-separated text, Avro, SequenceFiles,
  external catalog tables
* ``operators``  lazy ``DataFrame -> DataFrame`` operators
* ``plans``      ready-made jobs: one function per report over a folder of line tables, and
  path-to-path entry points that read raw files and write results
* ``streaming``  Structured Streaming versions of the counting, indexing and upsert jobs
"""

__version__ = "0.1.0"
