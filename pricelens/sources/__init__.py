"""Sources and sinks: landed tables, tagged CSV, workbooks, JSON quotes, table storage."""
