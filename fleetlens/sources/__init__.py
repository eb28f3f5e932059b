"""Sources and sinks: stored tables, the landing manifest and workbook grids."""
