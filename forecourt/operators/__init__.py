"""Pure DataFrame operations: quality rules, joins, marts, security, questions and reports."""
