"""Sources and sinks: CSV exports, the day-partitioned warehouse and the run ledger."""
