"""The catalog's batch jobs, from extraction to serving, and the views they write."""
