"""``DataFrame -> DataFrame`` building blocks.

* ``clean`` -- copies, trimming, label rules, date parsing, blanks, backfill, pruning.
* ``grouping`` -- two-stage aggregation on case- and accent-insensitive text keys.
* ``numbering`` -- skew-safe numbering within groups, consecutive ids, keys in order.
* ``ranking`` -- dense ranks within groups and global row numbers and ranks.
* ``joins`` -- size-checked broadcast of dimension tables.
* ``mutate`` -- updates, deletes, guards, raises, retention, audit rows.
* ``quality`` -- rule violations and column profiles.
* ``shape`` -- declared schemas, positional inserts, appends, defaults, column changes.
"""
