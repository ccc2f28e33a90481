"""DataFrame-to-DataFrame operators: record parsing, aggregates, stations, ordering, keyed
tables, write logs, packing and skew-safe ordered scans."""
