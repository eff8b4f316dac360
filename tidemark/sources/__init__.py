"""Sources and sinks: landed responses, JDBC tables and the HTTP fetcher."""
