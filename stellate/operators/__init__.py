"""DataFrame operators: conformance, typing, keys, links, joins, reconciliation and hierarchy."""
