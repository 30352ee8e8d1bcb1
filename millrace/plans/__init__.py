"""Ready jobs, one function per job taking ``(spark, tables_folder)``.

Each function reads the recorded feeds under the folder and returns its result as a
DataFrame. Jobs whose meaning depends on micro-batches (watermarks, update-mode output,
per-key state, upserts, checkpoints) run the real streaming query over a replay of the
recorded feed and return what its sink received; the others return the final result the
stream would reach, planned as one batch query.
"""
