"""Table operators: staging, marts, incremental loads, contracts, tests and reports."""
