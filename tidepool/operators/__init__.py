"""DataFrame-to-DataFrame operators: columns, rules, loads, audit, analytics."""
