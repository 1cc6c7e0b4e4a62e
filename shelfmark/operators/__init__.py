"""Set-based operators: the lending rules, queue ranking and data-quality checks."""
