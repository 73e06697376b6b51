"""Jobs and reports, one module per feed.

Each report function takes ``(spark, tables_dir)``: the folder holding the
landed tables (``indicator_feed``, ``marketing_feed``, ``donations``,
``donor_changes``, ``facilities``).  Jobs that write layers take explicit
paths; report functions that must write first put their layers in a fresh
folder below the session's checkpoint folder.
"""
