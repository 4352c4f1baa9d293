"""DataFrame operators: cleaning, landing, merge, grouping, statistics, surveillance, audits."""
