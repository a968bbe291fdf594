"""bundleflat: turn stores of nested clinical JSON bundles into flat, typed tables on Spark.

The package is a set of DataFrame-to-DataFrame operators built from Spark's built-in
functions.  Every operator takes and returns DataFrames on the caller's session, so a job
is an ordinary Spark plan that Catalyst can prune, push down and fuse.

Layout:

* ``functions``  column expressions: strict JSON body parsing, key and path rules, instants,
  narrative markup.
* ``sources``    readers and writers: the object store listing, bundle files, JDBC tables.
* ``operators``  the data work: flattening, file admission, deliveries, resources, typed
  clinical tables, identity linking, profiles and operations reports.
* ``plans``      end-to-end jobs that read a folder of tables and return a result.
* ``streaming``  the same rules as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
